SELECT date_trunc('hour', requested_at) AS hour_start, route, count(*) AS n_requests,
    count(*) FILTER (page > 1) AS n_deep_pages,
    count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS n_late,
    max(latency_ms) FILTER (isfinite(latency_ms)) AS max_latency_ms
FROM (
-- include: _routed_requests
)
GROUP BY hour_start, route
