SELECT topic, id, title, link, published, description FROM messages WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY message_no) = 1
