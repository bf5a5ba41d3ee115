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
  WHERE op = 'insert'
), mark AS (
  SELECT GREATEST(COALESCE((SELECT MAX(id) FROM books), 0),
                  COALESCE((SELECT MAX(id) FROM book_changes WHERE op = 'insert'), 0)) AS m
)
SELECT id, goodreads_id, author, published_date, title, image_url, description, created_by, created_by_id,
       avg_rating, ratings_count, ratings_1, ratings_2, ratings_3, ratings_4, ratings_5, best_season FROM books
UNION ALL
SELECT mark.m + f.seq AS id, NULL::INTEGER AS goodreads_id, author, published_date, title, image_url, description,
       NULL::VARCHAR AS created_by, NULL::VARCHAR AS created_by_id, NULL::DOUBLE AS avg_rating,
       NULL::INTEGER AS ratings_count, NULL::INTEGER AS ratings_1, NULL::INTEGER AS ratings_2,
       NULL::INTEGER AS ratings_3, NULL::INTEGER AS ratings_4, NULL::INTEGER AS ratings_5,
       NULL::INTEGER AS best_season
FROM f CROSS JOIN mark
