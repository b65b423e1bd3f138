WITH texts AS (
    SELECT track_id AS id, left(concat(name, ' ', city, ' ', country), 1000) AS text FROM tracks
)
-- include: _trigrams_of_texts
