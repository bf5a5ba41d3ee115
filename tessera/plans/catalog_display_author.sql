SELECT id, CASE WHEN author IS NULL OR author = '' THEN 'Unknown' ELSE author END AS author_display
FROM books
