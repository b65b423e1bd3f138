WITH texts AS (
    SELECT book_id AS id, search_text AS text
    FROM (
    -- include: book_search_texts
    )
)
SELECT trigram, count(*) AS n_books, min(id) AS min_book_id, min(set_size)::INTEGER AS smallest_set
FROM (
-- include: _trigrams_of_texts
)
GROUP BY trigram
