SELECT CASE WHEN message_no IS NULL THEN 'lost'
            WHEN send_id IS NULL THEN 'unreported'
            WHEN article_id IS DISTINCT FROM id THEN 'id_mismatch' END AS problem,
       topic, partition_no, msg_offset, send_id, article_id, id AS message_id
FROM (SELECT * FROM sends WHERE failure IS NULL)
FULL JOIN messages USING (topic, partition_no, msg_offset)
WHERE problem IS NOT NULL
