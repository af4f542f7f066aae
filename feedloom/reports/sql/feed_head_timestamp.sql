WITH heads AS (
    SELECT poll_id, published_at FROM entries
    QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY seq) = 1
)
SELECT poll_id, feed, polled_at,
       last_value(published_at IGNORE NULLS) OVER (PARTITION BY feed ORDER BY polled_at, poll_id)
           AS head_at,
       published_at IS NOT NULL AS from_this_poll
FROM feed_polls LEFT JOIN heads USING (poll_id)
