WITH marks AS (
    SELECT feed, polled_at FROM feed_polls WHERE failure IS NULL
    UNION
    SELECT feed, min(polled_at) FROM feed_polls GROUP BY feed
),
waits AS (
    SELECT feed, polled_at AS silent_since,
           lead(polled_at) OVER (PARTITION BY feed ORDER BY polled_at) AS resumed_at
    FROM marks
)
SELECT * FROM waits
WHERE coalesce(resumed_at, (SELECT max(polled_at) FROM feed_polls))
      > silent_since + INTERVAL 36 HOUR
