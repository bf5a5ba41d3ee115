SELECT * FROM books WHERE id IN (SELECT id FROM book_changes WHERE id IS NOT NULL)
