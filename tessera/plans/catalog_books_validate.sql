SELECT id, column_name, CAST(len AS INTEGER) AS length FROM (
  SELECT id, 'author' AS column_name, length(author) AS len, 255 AS lim FROM books
  UNION ALL SELECT id, 'published_date', length(published_date), 255 FROM books
  UNION ALL SELECT id, 'title', length(title), 255 FROM books
  UNION ALL SELECT id, 'image_url', length(image_url), 255 FROM books
  UNION ALL SELECT id, 'description', length(description), 4096 FROM books
  UNION ALL SELECT id, 'created_by', length(created_by), 255 FROM books
  UNION ALL SELECT id, 'created_by_id', length(created_by_id), 255 FROM books
) t
WHERE len > lim
