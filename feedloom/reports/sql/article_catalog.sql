WITH carriers AS (
    SELECT id, count(DISTINCT feed) AS n_feeds,
           list_sort(list_distinct(list(section_name))) AS sections,
           min(polled_at) AS first_seen_at, max(polled_at) AS last_seen_at
    FROM feed_entries LEFT JOIN feeds USING (feed) GROUP BY id
)
SELECT id, title, link, published_at, coalesce(n_feeds, 0) AS n_feeds,
       coalesce(sections, []) AS sections, first_seen_at, last_seen_at
FROM stored_articles LEFT JOIN publication_times USING (published) LEFT JOIN carriers USING (id)
