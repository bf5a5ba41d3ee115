WITH p AS (
  SELECT id, title, author, published_date, image_url, avg_rating
  FROM books
  ORDER BY lower(title) ASC NULLS FIRST, id
  LIMIT 6 OFFSET 0
)
SELECT p.*, CASE WHEN (SELECT COUNT(*) FROM p) = 6 THEN CAST(6 AS BIGINT) END AS next_offset
FROM p
ORDER BY lower(title) ASC NULLS FIRST, id
