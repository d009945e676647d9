SELECT date_trunc('minute', requested_at) - to_minutes(unnest(range(5))) AS window_start, upper(http_method) AS method,
       CASE WHEN url_path IN ('/health', '/metrics', '/v1/inventory/status', '/v1/ingest/inventory', '/v1/data/summary')
            THEN replace(url_path[2:], '/', '_') ELSE 'other' END AS endpoint,
       status_code, duration_seconds
FROM (SELECT DISTINCT * FROM api_requests)
