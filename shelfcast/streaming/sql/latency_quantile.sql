-- uses: _windowed_requests
WITH buckets AS (
    SELECT lag(high, 1, 0) OVER (ORDER BY high) AS low, high
    FROM unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10,
        'inf'::DOUBLE]) bounds (high)
), counts AS (
    SELECT window_start, method, endpoint, low, high, count(*) AS request_count,
           count(*) FILTER (duration_seconds <= low AND low > 0) AS earlier,
           count(*) FILTER (duration_seconds <= high) AS through
    FROM _windowed_requests JOIN buckets ON isfinite(duration_seconds) AND duration_seconds >= 0
    GROUP BY ALL
)
SELECT window_start, method, endpoint, request_count,
       CASE WHEN isinf(high) THEN 10
           ELSE low + (high - low) * (0.95 * request_count - earlier) / (through - earlier) END
           AS p95_seconds
FROM counts
WHERE through >= 0.95 * request_count
QUALIFY row_number() OVER (PARTITION BY window_start, method, endpoint ORDER BY high) = 1
