WITH delays AS (
    SELECT coalesce(section_name, 'unknown') AS section_name,
           CAST(floor((epoch_us(polled_at) - epoch_us(published_at)) / 1e6) AS BIGINT) AS delay
    FROM entries LEFT JOIN feeds USING (feed) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY polled_at, poll_id, seq) = 1
),
sections AS (
    SELECT section_name,
           count(*) FILTER (delay >= 0) AS n_delays,
           count(*) FILTER (delay < 0) AS n_negative,
           count(*) FILTER (delay > 86400) AS n_over_one_day,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS ascending
    FROM delays WHERE delay IS NOT NULL GROUP BY section_name
)
SELECT * EXCLUDE (ascending),
       ascending[(50 * n_delays + 99) // 100] AS p50_seconds,
       ascending[(95 * n_delays + 99) // 100] AS p95_seconds,
       ascending[n_delays] AS max_seconds
FROM sections
