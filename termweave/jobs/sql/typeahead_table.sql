WITH valued AS (
    SELECT book_id, left(term, unnest(range(1, least(length(term), 5) + 1))) AS prefix, term_value
    FROM (
    -- include: _live_term_values
    )
), scored AS (
    SELECT prefix, book_id, round(2 * sum(term_value) / (sum(term_value) + 1), 6) AS score FROM valued GROUP BY ALL
)
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY score DESC, book_id))::INTEGER AS place,
    book_id, score, count(*) OVER (PARTITION BY prefix) AS n_matches
FROM scored
QUALIFY place <= 5
