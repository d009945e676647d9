-- uses: backtest_frame
WITH errors AS (
    SELECT model, unnest(['all', 'intermittent', 'regular']) AS segment, demand_pattern, quantity_demand, forecast
    FROM backtest_frame UNPIVOT (forecast FOR model IN (lag_7, moving_average_7, moving_average_28, series))
), counted AS (
    SELECT *, CASE WHEN segment = 'all' OR (segment = 'intermittent') = (demand_pattern = 'intermittent')
                   THEN abs(quantity_demand - forecast) END AS error
    FROM errors
)
SELECT model, segment, count(error) AS row_count, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
       100 * avg(error / nullif(quantity_demand, 0)) AS mape
FROM counted
GROUP BY ALL
