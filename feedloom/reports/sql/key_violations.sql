SELECT topic, partition_no, msg_offset, id,
       CASE WHEN id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason,
       nullif(count(id) OVER (PARTITION BY id), 0) AS n_same_id
FROM messages QUALIFY count(id) OVER (PARTITION BY id) <> 1
