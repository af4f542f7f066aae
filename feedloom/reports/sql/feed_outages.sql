WITH followed AS (
    SELECT *,
           first_value(CASE WHEN failure IS NULL THEN poll_id END IGNORE NULLS) OVER onwards
               AS next_success
    FROM feed_polls
    WINDOW onwards AS (PARTITION BY feed ORDER BY polled_at, poll_id
                       ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT f.feed, f.poll_id AS first_poll_id, f.polled_at AS started_at, f.failure AS first_failure,
       count(*) OVER (PARTITION BY f.feed, next_success) AS n_failures,
       recovery.polled_at AS recovered_at
FROM followed f LEFT JOIN feed_polls recovery ON recovery.poll_id = f.next_success
WHERE f.failure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.feed, next_success ORDER BY f.polled_at, f.poll_id) = 1
