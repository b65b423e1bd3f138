WITH offered AS (
-- include: _track_trigrams
), asked AS (
    WITH texts AS (SELECT query_id AS id, strip_accents(query_text) AS text FROM track_queries)
    -- include: _trigrams_of_texts
)
SELECT asked.id AS query_id, offered.id AS track_id, count(*) / (asked.set_size + offered.set_size - count(*)) AS similarity
FROM asked JOIN offered USING (trigram)
GROUP BY asked.id, offered.id, asked.set_size, offered.set_size
HAVING 10 * count(*) >= 3 * (asked.set_size + offered.set_size - count(*))
