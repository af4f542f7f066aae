SELECT id, title, link, published, description FROM first_messages
