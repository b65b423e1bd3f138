SELECT term, count(*) AS n_books, sum(len(positions))::BIGINT AS n_occurrences,
    count(*) FILTER (contains(weights, 'A')) AS n_title_books, min(book_id) AS min_book_id, max(book_id) AS max_book_id
FROM (
-- include: book_search_vectors
)
GROUP BY term
