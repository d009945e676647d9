-- uses: seasonal_naive, croston
WITH stepped AS (
    SELECT part_id, demand_date, quantity_demand, route, (demand_date - last_date)::INT AS step,
           CASE WHEN step <= h AND route = 'regular' AND n >= 7 THEN 'seasonal_naive'
                WHEN step <= h AND route = 'intermittent' THEN 'croston'
                ELSE 'none' END AS model
    FROM train_test_split
    JOIN (SELECT part_id, arg_min(demand_pattern, demand_date) AS route FROM training_table GROUP BY ALL)
        USING (part_id)
    LEFT JOIN (SELECT DISTINCT part_id, n, last_date, h FROM _train_rows) USING (part_id)
    WHERE side = 'test'
)
SELECT r.*, CASE model WHEN 'seasonal_naive' THEN s.forecast WHEN 'croston' THEN c.forecast ELSE 0 END AS forecast
FROM stepped r LEFT JOIN seasonal_naive s USING (part_id, step) LEFT JOIN croston c USING (part_id)
