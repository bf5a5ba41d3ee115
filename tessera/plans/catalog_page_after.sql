SELECT id, title, author, published_date, image_url, avg_rating
FROM books
ORDER BY lower(title) ASC NULLS FIRST, id
LIMIT 10
