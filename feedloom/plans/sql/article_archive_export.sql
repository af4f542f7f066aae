SELECT id, title, link, published, description, published_day
FROM stored_articles LEFT JOIN publication_times USING (published)
