SELECT request_id, route, length(trimmed)::INTEGER AS n_characters
FROM (
-- include: _routed_requests
)
