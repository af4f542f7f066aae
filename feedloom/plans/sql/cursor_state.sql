SELECT feed, max(published_day) - 1 AS last_processed
FROM entries WHERE id IS NOT NULL AND published_day <= poll_day GROUP BY feed
