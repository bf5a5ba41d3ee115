WITH words AS (
    SELECT id, lower(unnest(regexp_extract_all(concat_ws(chr(10), title, author, description), '[\pL\pM\pN]+'))) AS word
    FROM books),
counted AS (SELECT word, id, COUNT(*) AS n_occurrences FROM words GROUP BY ALL),
spread AS (SELECT word, COUNT(*) AS n_books FROM counted GROUP BY ALL)
SELECT word, id, n_occurrences, n_books, n_occurrences * ln((SELECT COUNT(*) FROM books) / n_books) AS weight
FROM counted JOIN spread USING (word)
