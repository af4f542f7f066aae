SELECT id, title, link, published, description, topic, partition_no, msg_offset
FROM messages ANTI JOIN stored_articles USING (id)
WHERE is_unread AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_no) = 1
