SELECT id, feed, polled_at, title, published_day, newest_day - 1 AS cursor_day,
       count(*) OVER (PARTITION BY id) AS n_entries
FROM entries_after_history
QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id, seq) = 1
    AND bool_and(coalesce(published_day <= newest_day - 1, false)) OVER (PARTITION BY id)
