SELECT poll_id, seq, feed, id, title FROM feed_entries ANTI JOIN stored_articles USING (id)
