WITH authors AS (
    SELECT id, payload ->> 'author' AS author FROM messages WHERE author IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_no) = 1
)
SELECT * FROM stored_articles LEFT JOIN authors USING (id)
