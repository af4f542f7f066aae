SELECT feed, saved_at, last_processed, strftime(saved_day - 1, '%Y-%m-%d') AS day_before FROM saves
