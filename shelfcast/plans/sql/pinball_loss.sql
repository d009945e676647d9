-- uses: backtest_frame
SELECT forecast_name, avg(CASE WHEN error >= 0 THEN level ELSE level - 1 END * error) AS loss, count(*) AS row_count
FROM (
    SELECT unnest(['q10', 'q50', 'q90', 'selected']) AS forecast_name,
           unnest([0.1, 0.5, 0.9, critical_ratio]) AS level,
           quantity_demand - unnest([q10, q50, q90, selected_forecast]) AS error
    FROM backtest_frame
)
GROUP BY forecast_name
