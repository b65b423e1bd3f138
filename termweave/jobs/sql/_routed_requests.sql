-- Each logged request once, with its trimmed text and its route.
SELECT *, CASE
    WHEN trimmed = '' THEN 'blank'
    WHEN length(trimmed) <= 5 AND NOT regexp_matches(trimmed, '[''"\t-\r\x{85}\p{Z}]') THEN 'short'
    ELSE 'full' END AS route
FROM (SELECT DISTINCT *, regexp_replace(coalesce(query_text, ''), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS trimmed FROM search_log)
