WITH sorted AS (
    SELECT driver, route, count(*) AS n_requests, list(latency_ms ORDER BY latency_ms) AS latencies
    FROM (
    -- include: _routed_requests
    )
    WHERE driver IS NOT NULL AND isfinite(latency_ms)
    GROUP BY driver, route
), figures AS (
    SELECT driver, route, n_requests, latencies[n_requests * 50 // 100 + 1] AS p50_ms,
        latencies[n_requests * 95 // 100 + 1] AS p95_ms, list_avg(latencies) AS mean_ms
    FROM sorted
)
SELECT own.*, CASE WHEN own.p50_ms > 0 THEN baseline.p50_ms / own.p50_ms END AS speedup
FROM figures AS own
LEFT JOIN figures AS baseline ON baseline.route = own.route AND baseline.driver = 'substring'
