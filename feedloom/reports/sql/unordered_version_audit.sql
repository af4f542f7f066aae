SELECT topic, id, count(*) AS n_messages,
       count(DISTINCT [title, link, published, description]) AS n_versions,
       count(DISTINCT partition_no) AS n_partitions,
       count(*) FILTER (msg_key IS NULL) AS n_unkeyed
FROM messages WHERE id IS NOT NULL
GROUP BY topic, id HAVING n_versions > 1 AND n_partitions > 1
