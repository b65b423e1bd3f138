WITH known AS (
    SELECT shop_id, term, count(*) AS n_books
    FROM (
        SELECT shop_id, unnest(list_distinct(
        -- include: _terms_of_text
        )) AS term
        FROM (SELECT shop_id, concat_ws(' ', title, subtitle, author, summary) AS text FROM books WHERE deleted_at IS NULL)
    )
    GROUP BY ALL
), offered AS (
    SELECT *, (row_number() OVER (PARTITION BY shop_id, prefix ORDER BY n_books DESC, term))::INTEGER AS place
    FROM (SELECT *, left(term, unnest(range(1, length(term) + 1))) AS prefix FROM known)
    QUALIFY place <= 5
), typed AS (
    SELECT request_id, shop_id, list_last(
    -- include: _terms_of_text
    ) AS prefix
    FROM (
        SELECT DISTINCT request_id, shop_id,
            regexp_extract(regexp_replace(query_text, '[&|!()<>:*''"]', '', 'g'), '([^ \t-\r]*)[ \t-\r]*$', 1) AS text
        FROM search_log
    )
)
SELECT request_id, prefix, place, term AS completion, n_books FROM typed JOIN offered USING (shop_id, prefix)
