-- uses: backtest_frame
WITH scenarios AS (
    SELECT *, unnest(['base', 'low', 'medium', 'high']) AS scenario,
           unnest([under_cost, 5 * over_cost, 20 * over_cost, 100 * over_cost]) AS short_cost
    FROM backtest_frame
), chosen AS (
    SELECT *, CASE WHEN short_cost + over_cost = 0 THEN 0.5 ELSE short_cost / (short_cost + over_cost) END AS ratio,
           CASE WHEN ratio <= 0.3 THEN 0.1 WHEN ratio <= 0.7 THEN 0.5 ELSE 0.9 END AS level,
           CASE level WHEN 0.1 THEN q10 WHEN 0.5 THEN q50 ELSE q90 END AS newsvendor
    FROM scenarios
), costs AS (
    SELECT scenario, policy, median(level::DOUBLE) AS median_level,
           list_position(['lag_7', 'moving_average_7', 'moving_average_28', 'series'], policy) AS baseline_no,
           sum(short_cost * greatest(quantity_demand - stocked, 0)) AS shortage_cost,
           sum(over_cost * greatest(stocked - quantity_demand, 0)) AS overage_cost,
           shortage_cost + overage_cost AS total_cost
    FROM chosen UNPIVOT (stocked FOR policy IN (newsvendor, lag_7, moving_average_7, moving_average_28, series))
    GROUP BY scenario, policy
), compared AS (
    SELECT *, max(total_cost) FILTER (policy = 'newsvendor') OVER (PARTITION BY scenario) AS newsvendor_cost,
           min(total_cost) FILTER (policy <> 'newsvendor') OVER (PARTITION BY scenario) AS least_cost
    FROM costs
)
SELECT *, CASE WHEN total_cost = 0 THEN 0 ELSE 100 * (total_cost - newsvendor_cost) / total_cost END AS reduction_pct,
       baseline_no IS NOT DISTINCT FROM
           min(baseline_no) FILTER (total_cost <= least_cost * (1 + 1e-9)) OVER (PARTITION BY scenario)
           AS is_best_baseline
FROM compared
