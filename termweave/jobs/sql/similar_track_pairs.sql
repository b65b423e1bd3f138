WITH entries AS (
-- include: _track_trigrams
)
SELECT a.id AS track_a, b.id AS track_b, count(*) / (a.set_size + b.set_size - count(*)) AS similarity
FROM entries AS a JOIN entries AS b ON a.trigram = b.trigram AND a.id < b.id
GROUP BY a.id, b.id, a.set_size, b.set_size
HAVING 10 * count(*) >= 7 * (a.set_size + b.set_size - count(*))
