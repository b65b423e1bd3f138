SELECT
    query_text,
    trim(regexp_replace(regexp_replace(query_text, '[&|!()<>:*''"]', '', 'g'), '[ \t-\r]+', ' ', 'g'), ' ') AS cleaned,
    CASE WHEN cleaned = '' THEN '' ELSE replace(cleaned, ' ', ' & ') || ':*' END AS prefix_query,
    lower(trim(regexp_replace(strip_accents(query_text), '[ \t-\r]+', ' ', 'g'), ' ')) AS trigram_text
FROM (SELECT DISTINCT query_text FROM search_log WHERE query_text IS NOT NULL)
