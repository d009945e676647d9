SELECT part_id, category_id, supplier_id,
       coalesce(demand_pattern, 'unknown') AS demand_pattern,
       lead_time_days,
       CASE WHEN isfinite(current_stock) THEN current_stock END AS current_stock,
       CASE WHEN isfinite(unit_cost) THEN unit_cost END AS unit_cost,
       count(*) OVER (PARTITION BY part_id) AS source_rows
FROM part_master
WHERE part_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY line_no) = 1
