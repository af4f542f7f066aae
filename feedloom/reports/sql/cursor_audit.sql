WITH judged AS (
    SELECT *, EXISTS (SELECT 1 FROM saves earlier
                      WHERE earlier.feed = s.feed AND earlier.saved_at < s.saved_at
                        AND earlier.saved_day > s.saved_day) AS is_backward
    FROM (SELECT DISTINCT * FROM saves) s
)
SELECT feed,
       count(*) AS n_saves,
       count(last_processed) - count(saved_day) AS n_unreadable,
       count(*) FILTER (is_backward) AS n_backward,
       max(saved_day) AS saved_cursor,
       coalesce(max(saved_day) > CAST(max(saved_at) AT TIME ZONE 'UTC' AS DATE), false) AS is_ahead
FROM judged GROUP BY feed
