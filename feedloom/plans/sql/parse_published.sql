SELECT poll_id, seq, published, published_at, published_day FROM entries
