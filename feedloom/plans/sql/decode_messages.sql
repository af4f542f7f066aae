SELECT topic, partition_no, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'malformed'
            ELSE 'ok' END AS outcome,
       id, title, link, published, description
FROM messages
