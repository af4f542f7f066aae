SELECT topic, partition_no, msg_offset, id, title, link, published, description,
       CASE WHEN row_number() OVER sent = 1 THEN 'new' ELSE 'changed' END AS change_kind
FROM messages WHERE id IS NOT NULL
WINDOW sent AS (PARTITION BY topic, id ORDER BY message_no)
QUALIFY [title, link, published, description]
        IS DISTINCT FROM lag([title, link, published, description]) OVER sent
