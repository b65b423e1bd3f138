SELECT query_id, book_id, CASE
    WHEN contains(lower(title), needle) THEN 'title'
    WHEN contains(lower(subtitle), needle) THEN 'subtitle'
    WHEN contains(lower(author), needle) THEN 'author'
    WHEN contains(lower(summary), needle) THEN 'summary' END AS first_column
FROM books, (SELECT query_id, lower(regexp_replace(query_text, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS needle FROM book_queries)
WHERE needle != '' AND first_column IS NOT NULL
