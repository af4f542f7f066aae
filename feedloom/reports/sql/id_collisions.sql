SELECT id, count(DISTINCT e.link) AS n_links, count(DISTINCT e.title) AS n_titles,
       count(DISTINCT feed) AS n_feeds, s.link AS stored_link,
       count(DISTINCT e.link) FILTER (NOT EXISTS (SELECT 1 FROM stored_articles other
                                                  WHERE other.link = e.link)) AS n_unstored_links
FROM feed_entries e LEFT JOIN stored_articles s USING (id)
WHERE id IS NOT NULL AND e.link <> ''
GROUP BY id, s.link HAVING n_links > 1
