-- uses: routed_forecast
WITH errors AS (
    SELECT r.part_id, r.demand_date, r.forecast,
           abs(hidden.quantity_demand - CASE model WHEN 'croston' THEN coalesce(rate, 0) ELSE week.quantity_demand END)
               AS error
    FROM (SELECT *, unnest([1, 2]) AS w FROM routed_forecast WHERE model <> 'none') r
    JOIN _train_rows hidden ON hidden.part_id = r.part_id AND hidden.place = hidden.n - r.w * hidden.h + step
    LEFT JOIN _train_rows week ON week.part_id = r.part_id AND week.place = hidden.place - step - 6 + (step - 1) % 7
    LEFT JOIN _croston_fits c ON c.part_id = r.part_id AND c.w = r.w
    WHERE hidden.n - 2 * hidden.h >= CASE model WHEN 'croston' THEN 1 ELSE 7 END
), bounds AS (
    SELECT part_id, demand_date, quantile_cont(value, 0.1) AS lower_bound, quantile_cont(value, 0.9) AS upper_bound
    FROM (SELECT *, unnest([forecast - error, forecast + error]) AS value FROM errors)
    GROUP BY ALL
)
SELECT part_id, demand_date, route, model, quantity_demand, forecast, lower_bound, upper_bound
FROM routed_forecast LEFT JOIN bounds USING (part_id, demand_date)
