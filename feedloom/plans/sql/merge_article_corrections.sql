WITH incoming AS (
    SELECT id, title, link, published, description FROM entries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, poll_id DESC, seq DESC) = 1
)
SELECT i.*,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN [i.title, i.link, i.published, i.description]
                 IS DISTINCT FROM [s.title, s.link, s.published, s.description] THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM incoming i LEFT JOIN stored_articles s ON s.id = i.id
UNION ALL
SELECT *, 'not_polled' FROM stored_articles ANTI JOIN incoming USING (id)
