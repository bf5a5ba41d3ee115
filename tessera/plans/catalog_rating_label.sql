SELECT id, avg_rating,
       CASE avg_rating WHEN 1 THEN 'Terrible' WHEN 2 THEN 'Not Good' WHEN 3 THEN 'Average'
                       WHEN 4 THEN 'Good' WHEN 5 THEN 'Excelent' ELSE 'Not rated yet' END AS rating_label
FROM books
