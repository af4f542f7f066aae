WITH before_each AS (
    SELECT topic, partition_no, committed_offset,
           coalesce(lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) + 1,
                    committed_offset) AS first_missing,
           msg_offset - 1 AS last_missing
    FROM topic_messages LEFT JOIN committed_offsets USING (topic, partition_no)
)
SELECT topic, partition_no, first_missing, last_missing,
       last_missing - first_missing + 1 AS n_missing,
       coalesce(last_missing >= committed_offset, true) AS is_unread
FROM before_each WHERE first_missing <= last_missing
