SELECT * FROM books
WHERE id NOT IN (SELECT id FROM book_changes WHERE op = 'delete' AND id IS NOT NULL)
