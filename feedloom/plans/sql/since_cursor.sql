SELECT poll_id, seq, feed, id, published_day, saved_cursor
FROM landed_rows LEFT JOIN saved_cursors USING (feed)
WHERE published_day IS NULL OR saved_cursor IS NULL OR published_day > saved_cursor
