WITH lookbacks AS (
    SELECT unnest([0, 1, 2, 3, 7]) AS lookback_days
),
judged AS (
    SELECT id, lookback_days, coalesce(published_day > newest_day - lookback_days, true) AS passes
    FROM (SELECT *, unnest((SELECT list(lookback_days) FROM lookbacks)) AS lookback_days
          FROM entries_after_history)
)
SELECT lookback_days,
       count(*) FILTER (passes) AS n_passed,
       count(*) FILTER (NOT passes) AS n_blocked,
       count(DISTINCT id) FILTER (passes) AS n_ids_loaded,
       count(DISTINCT id) - n_ids_loaded AS n_ids_lost
FROM lookbacks LEFT JOIN judged USING (lookback_days) GROUP BY lookback_days
