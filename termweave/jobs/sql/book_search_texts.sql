SELECT book_id, left(whole, 1000) AS search_text, length(whole)::INTEGER AS full_length, length(whole) > 1000 AS was_cut
FROM (SELECT book_id, concat(title, ' ', subtitle, ' ', author, ' ', summary) AS whole FROM books)
