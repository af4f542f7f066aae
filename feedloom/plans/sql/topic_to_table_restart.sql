SELECT id, title, link, published, description,
       CASE WHEN appended_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 1 ELSE 2 END AS lot
FROM first_messages
