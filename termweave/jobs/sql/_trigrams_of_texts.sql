-- The distinct trigrams of each row of "texts" (id, text), with the size of the row's set.
SELECT *, count(*) OVER (PARTITION BY id) AS set_size
FROM (
    SELECT DISTINCT id, substring('  ' || word || ' ', unnest(range(1, length(word) + 2)), 3) AS trigram
    FROM (SELECT id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM texts)
)
