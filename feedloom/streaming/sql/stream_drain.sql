SELECT topic, partition_no, count(*) AS n_messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(msg_key) AS n_keyed,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
FROM topic_messages GROUP BY topic, partition_no
