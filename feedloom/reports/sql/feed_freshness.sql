WITH last_polls AS (
    SELECT feed, poll_id, failure,
           max(polled_at) FILTER (failure IS NULL) OVER (PARTITION BY feed) AS last_success_at
    FROM feed_polls
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY polled_at DESC, poll_id DESC) = 1
),
arrivals AS (
    SELECT feed, max(arrived_at) AS last_new_article_at
    FROM (SELECT feed, id, min(polled_at) AS arrived_at FROM entries GROUP BY feed, id)
    WHERE id IS NOT NULL GROUP BY feed
)
SELECT feed, last_success_at, last_new_article_at,
       CASE WHEN poll_id IS NULL THEN 'never_polled'
            WHEN failure IS NOT NULL THEN 'failing'
            WHEN last_new_article_at + INTERVAL 72 HOUR >= (SELECT max(polled_at) FROM feed_polls)
                THEN 'fresh'
            ELSE 'stale' END AS health
FROM feeds LEFT JOIN last_polls USING (feed) LEFT JOIN arrivals USING (feed)
