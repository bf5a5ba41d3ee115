WITH tally AS (
    SELECT CAST(date_trunc('week', voted_at AT TIME ZONE 'UTC') AS DATE) AS week_start, id,
           COUNT(*) AS n_votes, AVG(CAST(trim(rating) AS INT)) AS mean_rating
    FROM book_votes WHERE trim(rating) IN ('1', '2', '3', '4', '5') AND id IN (SELECT id FROM books)
    GROUP BY ALL)
SELECT week_start, position, id, title, n_votes, mean_rating
FROM (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_votes DESC, mean_rating DESC, id) AS position
      FROM tally)
JOIN books USING (id)
WHERE position <= 10
