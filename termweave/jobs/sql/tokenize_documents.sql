WITH analyzed AS (
    SELECT doc_id,
    -- include: _terms_of_text
    AS terms
    FROM documents
)
SELECT doc_id, term, count(*) AS n_occurrences, min(place)::INTEGER AS first_position
FROM (SELECT doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM analyzed)
GROUP BY doc_id, term
