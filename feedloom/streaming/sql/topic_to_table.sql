SELECT *, false AS added FROM stored_articles
UNION ALL
SELECT id, title, link, published, description, true
FROM first_messages ANTI JOIN stored_articles USING (id)
