SELECT id, title, author, published_date, image_url, avg_rating
FROM books
WHERE published_date = '1999'
ORDER BY lower(title) ASC NULLS FIRST, id
