WITH known AS (
    SELECT feed FROM feeds UNION SELECT feed FROM feed_polls
    UNION SELECT feed FROM feed_entries UNION SELECT feed FROM send_reports
)
SELECT feed,
       feed IN (SELECT feed FROM feeds) AS is_listed,
       (SELECT count(*) FROM feed_polls WHERE feed = known.feed) AS n_polls,
       (SELECT count(failure) FROM feed_polls WHERE feed = known.feed) AS n_failed_polls,
       (SELECT count(*) FROM entries WHERE feed = known.feed) AS n_entries,
       (SELECT count(*) FROM sends WHERE feed = known.feed AND failure IS NULL) AS n_delivered,
       (SELECT count(failure) FROM sends WHERE feed = known.feed) AS n_failed_sends
FROM known
