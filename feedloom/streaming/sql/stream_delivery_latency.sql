SELECT s.send_id, s.feed, s.topic, m.topic IS NOT NULL AS confirmed,
       (epoch_us(m.appended_at) - epoch_us(s.sent_at)) // 1000 AS latency_ms
FROM sends s
LEFT JOIN topic_messages m
       ON m.topic = s.topic AND m.partition_no = s.partition_no AND m.msg_offset = s.msg_offset
      AND m.appended_at BETWEEN s.sent_at AND s.sent_at + INTERVAL 10 MINUTE
WHERE s.failure IS NULL
