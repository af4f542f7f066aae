WITH spaced AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY feed ORDER BY sent_at)
                  AS pause_us
    FROM sends
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 300e6) OVER (PARTITION BY feed ORDER BY sent_at) AS run_no
    FROM spaced
)
SELECT feed, min(sent_at) AS started_at, max(sent_at) AS ended_at,
       count(*) - count(failure) AS n_delivered, count(failure) AS n_failed
FROM numbered GROUP BY feed, run_no
