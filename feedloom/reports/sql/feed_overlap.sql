WITH carried AS (
    SELECT feed, id, count(*) OVER (PARTITION BY feed) AS n
    FROM (SELECT DISTINCT feed, id FROM feed_entries WHERE id IS NOT NULL)
)
SELECT a.feed AS feed_a, b.feed AS feed_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / least(a.n, b.n) AS containment
FROM carried a JOIN carried b ON a.id = b.id AND a.feed < b.feed
GROUP BY a.feed, b.feed, a.n, b.n HAVING count(*) >= 5
