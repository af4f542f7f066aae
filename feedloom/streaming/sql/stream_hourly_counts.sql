SELECT topic,
       date_trunc('hour', appended_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_messages,
       count(*) FILTER (payload IS NULL) AS n_undecodable,
       count(*) FILTER (payload IS NOT NULL AND id IS NULL) AS n_no_id,
       count(DISTINCT id) AS n_articles
FROM messages GROUP BY topic, hour_start
