SELECT id, title, link, published, description, appended_at AS updated_at,
       count(*) OVER (PARTITION BY id) AS n_messages
FROM messages WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_no DESC) = 1
