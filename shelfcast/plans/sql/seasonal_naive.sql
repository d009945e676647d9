-- uses: _train_rows
SELECT part_id, step::INT AS step, last_date + step::INT AS demand_date, quantity_demand AS forecast
FROM (SELECT *, unnest(generate_series(place - n + 7, h, 7)) AS step FROM _train_rows WHERE n >= 7 AND place > n - 7)
