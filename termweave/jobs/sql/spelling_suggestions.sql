WITH counted AS (
    SELECT shop_id, term, count(*) FILTER (is_book) AS n_books, count(*) FILTER (NOT is_book) AS n_requests
    FROM (
        SELECT shop_id, is_book, unnest(list_distinct(
        -- include: _terms_of_text
        )) AS term
        FROM (
            SELECT shop_id, true AS is_book, concat_ws(' ', title, subtitle, author, summary) AS text
            FROM books WHERE deleted_at IS NULL
            UNION ALL
            SELECT shop_id, false, query_text FROM (SELECT DISTINCT * FROM search_log)
        )
    )
    GROUP BY ALL
), entries AS (
    SELECT * FROM counted JOIN (
        WITH texts AS (SELECT DISTINCT term AS id, term AS text FROM counted)
        -- include: _trigrams_of_texts
    ) ON id = term
), pairs AS (
    SELECT shop_id, lacking.term, known.term AS suggestion, known.n_books, lacking.n_requests,
        lacking.set_size + known.set_size AS n_both, count(*) AS n_shared
    FROM entries AS lacking JOIN entries AS known USING (shop_id, trigram)
    WHERE lacking.n_books = 0 AND known.n_books > 0
    GROUP BY ALL
)
SELECT shop_id, term, suggestion, n_shared / (n_both - n_shared) AS similarity, n_requests
FROM pairs
WHERE 10 * n_shared >= 3 * (n_both - n_shared)
QUALIFY row_number() OVER (PARTITION BY shop_id, term ORDER BY similarity DESC, n_books DESC, suggestion) = 1
