SELECT poll_day, feed, count(DISTINCT poll_id) AS n_polls, count(*) AS n_entries,
       max(polled_at) AS last_polled_at
FROM entries GROUP BY poll_day, feed
