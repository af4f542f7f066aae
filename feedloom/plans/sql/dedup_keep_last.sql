SELECT poll_id, id, seq, title, link, published, description FROM sightings
