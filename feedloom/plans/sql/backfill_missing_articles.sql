SELECT id, title, link, published, description, feed, polled_at
FROM first_sightings ANTI JOIN stored_articles USING (id)
