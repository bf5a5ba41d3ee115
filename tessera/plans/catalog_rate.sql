WITH v AS (
  SELECT id, seq, CAST(trim(rating) AS DOUBLE) AS value
  FROM book_votes
  WHERE regexp_full_match(trim(rating), '[0-9]+(\.[0-9]+)?')
), latest AS (
  SELECT id, arg_max(value, seq) AS value FROM v GROUP BY id
)
SELECT b.id, b.goodreads_id, b.author, b.published_date, b.title, b.image_url, b.description,
       b.created_by, b.created_by_id, COALESCE(l.value, b.avg_rating) AS avg_rating,
       b.ratings_count, b.ratings_1, b.ratings_2, b.ratings_3, b.ratings_4, b.ratings_5, b.best_season
FROM books b LEFT JOIN latest l ON l.id = b.id
