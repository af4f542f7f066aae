-- Terms that the SQL definitions of the queries share.
WITH publication_times AS (
    SELECT published,
           CASE WHEN regexp_full_match(
                    published,
                    '(?i)(mon|tue|wed|thu|fri|sat|sun), \d{1,2} [a-z]{3} \d{4} '
                    || '([01]\d|2[0-3]):[0-5]\d:[0-5]\d (gmt|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))')
                THEN try_strptime(
                    replace(upper(substr(published, 6)), 'GMT', '+0000'), '%d %b %Y %H:%M:%S %z')
           END AS published_at,
           CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS published_day
    FROM (SELECT published FROM feed_entries UNION SELECT published FROM stored_articles)
),
landed_rows AS (
    SELECT *, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS poll_day
    FROM feed_entries LEFT JOIN publication_times USING (published)
),
entries AS (
    SELECT DISTINCT * FROM landed_rows
),
-- Per poll and id, the entry that stands last.
sightings AS (
    SELECT * FROM entries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, id ORDER BY seq DESC) = 1
),
first_sightings AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id, seq) = 1
),
-- Entries with an id, and their feed's latest credible publication day from earlier poll days.
entries_after_history AS (
    SELECT *, (SELECT max(earlier.published_day) FROM entries earlier
               WHERE earlier.feed = e.feed AND earlier.poll_day < e.poll_day
                 AND earlier.id IS NOT NULL AND earlier.published_day <= earlier.poll_day
              ) AS newest_day
    FROM entries e WHERE id IS NOT NULL
),
saves AS (
    SELECT *, CASE WHEN regexp_full_match(last_processed, '\d{4}-\d{1,2}-\d{1,2}')
                   THEN TRY_CAST(last_processed AS DATE) END AS saved_day
    FROM cursor_saves
),
saved_cursors AS (
    SELECT feed, max(saved_day) AS saved_cursor FROM saves GROUP BY feed
),
committed_offsets AS (
    SELECT topic, partition_no, max(next_offset) AS committed_offset
    FROM consumer_commits GROUP BY ALL
),
payloads AS (
    SELECT *, CASE WHEN encode(text) <> msg_value OR NOT json_valid(text) THEN NULL
                   WHEN regexp_matches(text, '^\s*\{') THEN text END AS payload
    FROM (SELECT *, decode(msg_value, 'replace') AS text FROM topic_messages)
),
messages AS (
    SELECT *,
           payload ->> 'id' AS id,
           payload ->> 'title' AS title,
           payload ->> 'link' AS link,
           payload ->> 'published' AS published,
           payload ->> 'description' AS description,
           coalesce(msg_offset >= committed_offset, true) AS is_unread,
           row_number() OVER (ORDER BY appended_at, topic, partition_no, msg_offset) AS message_no
    FROM payloads LEFT JOIN committed_offsets USING (topic, partition_no)
),
first_messages AS (
    SELECT * FROM messages WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY message_no) = 1
),
sends AS (
    SELECT DISTINCT * FROM send_reports
)
