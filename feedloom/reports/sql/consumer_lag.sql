SELECT topic, partition_no, c.committed_offset,
       max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (is_unread) AS n_unread,
       CAST(coalesce(sum(octet_length(msg_value)) FILTER (is_unread), 0) AS BIGINT) AS unread_bytes,
       min(appended_at) FILTER (is_unread) AS oldest_unread_at
FROM messages FULL JOIN committed_offsets c USING (topic, partition_no) GROUP BY ALL
