SELECT "partition", "offset", username, content, lang, created_at FROM posts
