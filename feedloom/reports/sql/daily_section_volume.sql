WITH days AS (
    SELECT id, published_day FROM entries WHERE id IS NOT NULL AND published_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id, seq) = 1
),
sections AS (
    SELECT id, coalesce(section_name, 'unknown') AS section_name
    FROM feed_entries LEFT JOIN feeds USING (feed)
)
SELECT ['day_section', 'day', 'section', 'total'][grouping(published_day, section_name) + 1]
           AS grain,
       published_day, section_name, count(DISTINCT id) AS n_articles
FROM days JOIN sections USING (id) GROUP BY CUBE (published_day, section_name)
