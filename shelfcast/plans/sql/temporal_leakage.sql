-- uses: _logged_parameters
WITH dates AS (
    SELECT run_id, key, try_cast(value AS DATE) AS day FROM _logged_parameters
    WHERE regexp_full_match(value, '\d{4}-\d\d-\d\d')
), periods AS (
    SELECT run_id, site_id, max(day) FILTER (key = 'train_start') AS train_start,
           max(day) FILTER (key = 'train_end') AS train_end, max(day) FILTER (key = 'test_start') AS test_start,
           max(day) FILTER (key = 'test_end') AS test_end
    FROM model_runs LEFT JOIN dates USING (run_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN (train_start <= train_end AND test_start <= test_end) IS NOT true THEN 'unknown'
            WHEN test_start > train_end THEN 'ok' WHEN test_end < train_start THEN 'out_of_order' ELSE 'overlap' END
           AS verdict,
       CASE verdict WHEN 'unknown' THEN NULL
            WHEN 'overlap' THEN least(train_end, test_end) - greatest(train_start, test_start) + 1
                ELSE 0 END AS shared_days
FROM periods
