-- What each term is worth in each live book: its j-th occurrence counts 1/j^2, its heaviest in full.
SELECT book_id, term,
    (list_sum([w[j] / (j * j) FOR j IN range(1, len(w) + 1)])
        + list_max(w) - list_max(w) / pow(list_position(w, list_max(w)), 2)) / 1.64493406685 AS term_value
FROM (
    SELECT book_id, term,
        [CASE letter WHEN 'A' THEN 1.0 WHEN 'B' THEN 0.4 ELSE 0.2 END::DOUBLE FOR letter IN string_split(weights, '')] AS w
    FROM (
    -- include: book_search_vectors
    )
    WHERE book_id IN (SELECT book_id FROM books WHERE deleted_at IS NULL)
)
