WITH o AS (
  SELECT id, title, row_number() OVER (ORDER BY lower(title) ASC NULLS FIRST, id) - 1 AS pos
  FROM books
)
SELECT CAST(pos // 6 + 1 AS BIGINT) AS page,
       CAST((pos // 6) * 6 AS BIGINT) AS "offset",
       arg_min(id, pos) AS first_id,
       arg_min_null(title, pos) AS first_title,
       CAST(COUNT(*) AS BIGINT) AS n_books
FROM o
GROUP BY pos // 6
