WITH ids AS (
    SELECT id FROM entries UNION SELECT id FROM messages UNION SELECT id FROM stored_articles
),
counted AS (
    SELECT id,
           (SELECT count(*) FROM entries WHERE id = ids.id) AS n_entries,
           (SELECT count(*) FROM messages WHERE id = ids.id) AS n_messages,
           (SELECT count(*) FROM messages WHERE id = ids.id AND is_unread) AS n_unread
    FROM ids WHERE id IS NOT NULL
)
SELECT *, CASE WHEN id IN (SELECT id FROM stored_articles) THEN 'stored'
               WHEN n_unread > 0 THEN 'awaiting_load'
               WHEN n_messages > 0 THEN 'read_not_stored'
               ELSE 'not_on_topic' END AS stage
FROM counted
