WITH offered AS (
    SELECT book_id AS related_id, shop_id, genre, term, term_value
    FROM (
    -- include: _live_term_values
    ) JOIN books USING (book_id)
), titles AS (
    SELECT book_id, shop_id, genre, list_distinct(
    -- include: _terms_of_text
    ) AS words
    FROM (SELECT *, title AS text FROM books WHERE deleted_at IS NULL)
), ranked AS (
    SELECT book_id, related_id, sum(term_value) / n_words AS text_rank
    FROM (SELECT *, unnest(words) AS term, len(words) AS n_words FROM titles) JOIN offered USING (shop_id, genre, term)
    WHERE book_id != related_id
    GROUP BY book_id, related_id, n_words
)
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY score DESC, related_id))::INTEGER AS place,
    related_id, score
FROM (SELECT *, round(2 * text_rank / (text_rank + 1), 6) AS score FROM ranked)
QUALIFY place <= 5
