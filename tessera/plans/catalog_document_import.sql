WITH valid AS (
  SELECT doc_key, body, exported_at
  FROM book_documents
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), latest AS (
  SELECT * FROM (
    SELECT v.*, row_number() OVER (PARTITION BY doc_key ORDER BY exported_at DESC, body DESC) AS rn
    FROM valid v) r
  WHERE rn = 1
)
SELECT doc_key AS id,
       json_extract_string(body, '$.title') AS title,
       json_extract_string(body, '$.author') AS author,
       json_extract_string(body, '$.publishedDate') AS published_date,
       json_extract_string(body, '$.description') AS description,
       json_extract_string(body, '$.imageUrl') AS image_url,
       json_extract_string(body, '$.createdBy') AS created_by,
       json_extract_string(body, '$.createdById') AS created_by_id,
       CASE WHEN regexp_full_match(json_extract_string(body, '$.avg_rating'),
                                   '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN CAST(json_extract_string(body, '$.avg_rating') AS DOUBLE) END AS avg_rating
FROM latest
