SELECT poll_id, seq, id, title, link, published, description, CAST(NULL AS VARCHAR) AS lang
FROM entries
