WITH votes AS (
  SELECT id, COUNT(*) AS n
  FROM book_votes
  WHERE trim(rating) IN ('1', '2', '3', '4', '5')
  GROUP BY id
)
SELECT CASE WHEN b.author IS NULL OR b.author = '' THEN 'Unknown' ELSE b.author END AS author,
       CAST(COUNT(*) AS BIGINT) AS n_books,
       CAST(COUNT(b.avg_rating) AS BIGINT) AS n_rated,
       AVG(b.avg_rating) AS mean_avg_rating,
       CAST(COALESCE(SUM(v.n), 0) AS BIGINT) AS n_votes
FROM books b LEFT JOIN votes v ON v.id = b.id
GROUP BY 1
