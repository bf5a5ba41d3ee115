WITH s AS (
  SELECT v.id, CAST(trim(v.rating) AS INTEGER) AS star
  FROM book_votes v
  WHERE trim(v.rating) IN ('1', '2', '3', '4', '5')
    AND v.id IN (SELECT id FROM books)
)
SELECT id,
       CAST(COUNT(*) AS BIGINT) AS ratings_count,
       CAST(COUNT(*) FILTER (WHERE star = 1) AS BIGINT) AS ratings_1,
       CAST(COUNT(*) FILTER (WHERE star = 2) AS BIGINT) AS ratings_2,
       CAST(COUNT(*) FILTER (WHERE star = 3) AS BIGINT) AS ratings_3,
       CAST(COUNT(*) FILTER (WHERE star = 4) AS BIGINT) AS ratings_4,
       CAST(COUNT(*) FILTER (WHERE star = 5) AS BIGINT) AS ratings_5,
       AVG(star) AS mean_rating
FROM s
GROUP BY id
