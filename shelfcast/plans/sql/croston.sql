-- uses: _croston_fits
SELECT part_id, coalesce(demand_days, 0) AS demand_days, smoothed_size, smoothed_gap,
       coalesce(rate, 0) AS forecast, 0.95 * forecast AS sba_forecast
FROM (SELECT DISTINCT part_id FROM _train_rows) LEFT JOIN (FROM _croston_fits WHERE w = 0) USING (part_id)
