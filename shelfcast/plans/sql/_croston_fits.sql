-- uses: _train_rows
-- Croston's method on each history less its last w horizons. Smoothing is written as a weighted sum.
WITH demands AS (
    SELECT part_id, w, quantity_demand AS size,
           place - lag(place, 1, 0) OVER ordered AS gap,
           CASE WHEN row_number() OVER ordered = 1 THEN 1 ELSE 0.1 END
               * pow(0.9, count(*) OVER (PARTITION BY part_id, w) - row_number() OVER ordered) AS weight
    FROM (SELECT *, unnest([0, 1, 2]) AS w FROM _train_rows)
    WHERE quantity_demand <> 0 AND place <= n - w * h
    WINDOW ordered AS (PARTITION BY part_id, w ORDER BY place)
)
SELECT part_id, w, count(*) AS demand_days, sum(weight * size) AS smoothed_size, sum(weight * gap) AS smoothed_gap,
       smoothed_size / smoothed_gap AS rate
FROM demands
GROUP BY part_id, w
