-- uses: _windowed_requests
SELECT window_start, method, endpoint, status_code, count(*) AS request_count, count(*) / 300 AS rate,
       sum(count(*) / 300) OVER (PARTITION BY window_start, method, endpoint) AS endpoint_rate,
       sum(count(*) / 300) OVER (PARTITION BY window_start, status_code) AS status_rate
FROM _windowed_requests
GROUP BY window_start, method, endpoint, status_code
