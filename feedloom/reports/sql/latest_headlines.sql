WITH newest_versions AS (
    SELECT * FROM entries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, id
                               ORDER BY polled_at DESC, poll_id DESC, seq DESC) = 1
)
SELECT feed,
       CAST(row_number() OVER (PARTITION BY feed ORDER BY published_at DESC, id) AS INTEGER)
           AS headline_rank,
       id, title, link, published_at
FROM newest_versions WHERE published_day <= poll_day QUALIFY headline_rank <= 10
