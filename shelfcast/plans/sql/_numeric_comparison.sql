-- uses: _monitored_rows
WITH cells AS (
    SELECT scope, column_name, value, (drift = 'reference')::INT AS old
    FROM _monitored_rows UNPIVOT (value FOR column_name IN (
        quantity_demand, lag_7, lag_14, lag_28, rolling_mean_7, rolling_mean_28, rolling_std_28,
        lead_time_days, day_of_week, month, week_of_year
    ))
), gaps AS (
    SELECT *, lead(value) OVER exact - value AS width,
           abs(sum(old) OVER exact / sum(old) OVER whole - sum(1 - old) OVER exact / sum(1 - old) OVER whole) AS gap,
           abs(sum(old) OVER coarse / sum(old) OVER whole - sum(1 - old) OVER coarse / sum(1 - old) OVER whole)
               AS coarse_gap
    FROM cells
    WINDOW whole AS (PARTITION BY scope, column_name),
           exact AS (PARTITION BY scope, column_name ORDER BY value),
           coarse AS (PARTITION BY scope, column_name ORDER BY round(value, 6))
), measures AS (
    SELECT scope, column_name, sum(old)::BIGINT AS reference_rows, sum(1 - old)::BIGINT AS current_rows,
           sum(gap * width) AS distance, stddev_pop(value) FILTER (old = 1) AS reference_std,
           distance / greatest(reference_std, 0.001) AS score, max(coarse_gap) AS statistic,
           statistic * statistic * reference_rows * current_rows / count(*) AS t
    FROM gaps
    GROUP BY scope, column_name
    HAVING reference_rows > 0 AND current_rows > 0
), tails AS (
    SELECT *, CASE WHEN t < 0.001 THEN 1
                   ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * t) FOR k IN range(1, 300)]) END AS tail
    FROM measures
)
SELECT *, CASE WHEN tail < 1e-9 THEN 0 ELSE tail END AS p_value FROM tails
