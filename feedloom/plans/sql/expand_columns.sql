SELECT poll_id, seq, id, origin, media,
       origin.href AS origin_href,
       origin.title AS origin_title,
       media.credit AS media_credit,
       media.keywords AS media_keywords,
       media.thumbnail.url AS media_thumbnail_url,
       media.thumbnail.width AS media_thumbnail_width,
       media.thumbnail.height AS media_thumbnail_height
FROM entries
