WITH proposals AS (
    SELECT feed,
           max(published_day) FILTER (id IS NOT NULL AND published_day <= poll_day) - 1
               AS proposed_cursor
    FROM entries GROUP BY feed
)
SELECT feed, saved_cursor, proposed_cursor, greatest(saved_cursor, proposed_cursor) AS next_cursor
FROM saved_cursors FULL JOIN proposals USING (feed)
