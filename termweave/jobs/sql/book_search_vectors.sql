WITH parts AS (
    SELECT book_id, unnest([1, 2, 3, 4]) AS part, unnest(['A', 'B', 'B', 'C']) AS letter,
        unnest([title, subtitle, author, summary]) AS text
    FROM books
), analyzed AS (
    SELECT book_id, part, letter,
    -- include: _terms_of_text
    AS terms
    FROM parts
), numbered AS (
    SELECT book_id, term, letter, row_number() OVER (PARTITION BY book_id ORDER BY part, within_part) AS serial
    FROM (SELECT book_id, part, letter, unnest(terms) AS term, generate_subscripts(terms, 1) AS within_part FROM analyzed)
), clamped AS (
    SELECT book_id, term, least(serial, 16383)::INTEGER AS place, arg_min(letter, serial) AS letter
    FROM numbered
    GROUP BY ALL
)
SELECT book_id, term, list(place ORDER BY place)[:256] AS positions,
    left(string_agg(letter, '' ORDER BY place), 256) AS weights
FROM clamped
GROUP BY book_id, term
