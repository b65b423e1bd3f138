WITH gaps AS (
    SELECT *, coalesce(requested_at > lag(requested_at) OVER in_order + INTERVAL 30 SECOND, true) AS opens
    FROM (
    -- include: _routed_requests
    )
    WHERE visitor_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY shop_id, visitor_id ORDER BY requested_at, request_id)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY shop_id, visitor_id ORDER BY requested_at, request_id) AS burst
    FROM gaps
)
SELECT shop_id, visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
    count(*) FILTER (route = 'short') AS n_short, last(query_text ORDER BY requested_at, request_id) AS final_query
FROM numbered
GROUP BY shop_id, visitor_id, burst
