SELECT lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS norm_title,
       CAST(COUNT(*) AS BIGINT) AS n_books,
       MIN(id) AS min_id,
       CAST(COUNT(DISTINCT title) AS BIGINT) AS n_spellings
FROM books
WHERE title IS NOT NULL
GROUP BY 1
HAVING COUNT(*) >= 2
