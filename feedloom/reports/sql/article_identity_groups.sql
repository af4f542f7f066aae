WITH RECURSIVE uses AS (
    SELECT DISTINCT id, nullif(link, '') AS link FROM feed_entries WHERE id <> ''
),
reachable (id, other) AS (
    SELECT id, id FROM uses
    UNION
    SELECT r.id, b.id
    FROM reachable r JOIN uses a ON a.id = r.other JOIN uses b ON b.link = a.link
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY id
