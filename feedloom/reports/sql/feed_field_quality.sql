SELECT feed,
       count(*) AS n_entries,
       count(*) FILTER (coalesce(trim(id, e' \t\r\n'), '') = '') AS n_blank_id,
       count(*) FILTER (coalesce(trim(title, e' \t\r\n'), '') = '') AS n_blank_title,
       count(*) FILTER (coalesce(trim(link, e' \t\r\n'), '') = '') AS n_blank_link,
       count(*) FILTER (coalesce(trim(description, e' \t\r\n'), '') = '') AS n_blank_description,
       count(*) FILTER (published_at IS NULL) AS n_undated,
       count(*) FILTER (published_day > poll_day) AS n_future,
       count(*) FILTER (regexp_matches(concat(title, description), '[^\x00-\x7F]')) AS n_non_ascii,
       max(length(description)) AS max_description_chars
FROM entries GROUP BY feed
