SELECT id, title, author, published_date, image_url, avg_rating
FROM books
WHERE lower(title) LIKE '%ter%'
ORDER BY lower(title) ASC NULLS FIRST, id
