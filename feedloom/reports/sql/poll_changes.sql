WITH polls AS (
    SELECT poll_id, feed,
           lag(poll_id) OVER (PARTITION BY feed ORDER BY polled_at, poll_id) AS previous_poll_id
    FROM feed_polls WHERE failure IS NULL
),
in_both AS (
    SELECT p.poll_id,
           [a.title, a.link, a.published, a.description]
               IS DISTINCT FROM [b.title, b.link, b.published, b.description] AS edited
    FROM polls p
    JOIN sightings a ON a.poll_id = p.poll_id
    JOIN sightings b ON b.poll_id = p.previous_poll_id AND b.id = a.id
),
sizes AS (
    SELECT *,
           (SELECT count(*) FROM sightings WHERE poll_id = p.poll_id) AS n_ids,
           (SELECT count(*) FROM sightings WHERE poll_id = p.previous_poll_id) AS n_before,
           (SELECT count(*) FROM in_both WHERE poll_id = p.poll_id) AS n_both,
           (SELECT count(*) FROM in_both WHERE poll_id = p.poll_id AND edited) AS n_edited
    FROM polls p
)
SELECT poll_id, feed, previous_poll_id, n_ids,
       n_ids - n_both AS n_added, n_before - n_both AS n_removed, n_edited
FROM sizes
