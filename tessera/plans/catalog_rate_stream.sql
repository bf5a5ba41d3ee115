WITH v AS (
  SELECT id, seq, CAST(trim(rating) AS DOUBLE) AS value
  FROM book_votes
  WHERE regexp_full_match(trim(rating), '[0-9]+(\.[0-9]+)?')
    AND id IN (SELECT id FROM books)
)
SELECT id, arg_max(value, seq) AS avg_rating, MAX(seq) AS seq
FROM v GROUP BY id
