WITH f AS (
  SELECT seq, op, id,
         coalesce(len(list_filter(fields, lambda x: x.name = 'title')), 0) > 0 AS has_title,
         list_filter(fields, lambda x: x.name = 'title')[-1].value AS title,
         coalesce(len(list_filter(fields, lambda x: x.name = 'author')), 0) > 0 AS has_author,
         list_filter(fields, lambda x: x.name = 'author')[-1].value AS author,
         coalesce(len(list_filter(fields, lambda x: x.name = 'publishedDate')), 0) > 0 AS has_published_date,
         list_filter(fields, lambda x: x.name = 'publishedDate')[-1].value AS published_date,
         coalesce(len(list_filter(fields, lambda x: x.name = 'imageUrl')), 0) > 0 AS has_image_url,
         list_filter(fields, lambda x: x.name = 'imageUrl')[-1].value AS image_url,
         coalesce(len(list_filter(fields, lambda x: x.name = 'description')), 0) > 0 AS has_description,
         list_filter(fields, lambda x: x.name = 'description')[-1].value AS description
  FROM book_changes
  WHERE op = 'patch' AND id IN (SELECT id FROM books)
), u AS (
  SELECT id,
         bool_or(has_title) AS has_title, arg_max_null(title, seq) FILTER (WHERE has_title) AS title,
         bool_or(has_author) AS has_author, arg_max_null(author, seq) FILTER (WHERE has_author) AS author,
         bool_or(has_published_date) AS has_published_date,
         arg_max_null(published_date, seq) FILTER (WHERE has_published_date) AS published_date,
         bool_or(has_image_url) AS has_image_url,
         arg_max_null(image_url, seq) FILTER (WHERE has_image_url) AS image_url,
         bool_or(has_description) AS has_description,
         arg_max_null(description, seq) FILTER (WHERE has_description) AS description
  FROM f GROUP BY id
)
SELECT b.id, b.goodreads_id,
       CASE WHEN u.has_author THEN u.author ELSE b.author END AS author,
       CASE WHEN u.has_published_date THEN u.published_date ELSE b.published_date END AS published_date,
       CASE WHEN u.has_title THEN u.title ELSE b.title END AS title,
       CASE WHEN u.has_image_url THEN u.image_url ELSE b.image_url END AS image_url,
       CASE WHEN u.has_description THEN u.description ELSE b.description END AS description,
       b.created_by, b.created_by_id, b.avg_rating, b.ratings_count, b.ratings_1, b.ratings_2,
       b.ratings_3, b.ratings_4, b.ratings_5, b.best_season
FROM books b LEFT JOIN u ON u.id = b.id
