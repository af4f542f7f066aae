WITH compared AS (
    SELECT *, [title, link, published, description]
              IS DISTINCT FROM lag([title, link, published, description]) OVER seen AS begins
    FROM sightings WINDOW seen AS (PARTITION BY id ORDER BY polled_at, poll_id, seq)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY id ORDER BY polled_at, poll_id, seq)
                  AS revision
    FROM compared
)
SELECT id, revision, title, link, published, description,
       min(polled_at) AS valid_from,
       lead(min(polled_at)) OVER (PARTITION BY id ORDER BY revision) AS valid_to,
       count(*) AS n_sightings
FROM numbered GROUP BY id, revision, title, link, published, description
