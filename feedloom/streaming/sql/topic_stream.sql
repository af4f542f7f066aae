SELECT topic, partition_no, msg_offset, appended_at, msg_key, msg_value FROM topic_messages
