-- uses: parts_metadata
SELECT part_id, demand_date, quantity_demand,
       coalesce(d.demand_pattern, p.demand_pattern, 'unknown') AS demand_pattern,
       category_id, supplier_id, lead_time_days
FROM demand_history d LEFT JOIN parts_metadata p USING (part_id)
WHERE part_id IS NOT NULL AND demand_date IS NOT NULL AND isfinite(quantity_demand) AND quantity_demand >= 0
QUALIFY row_number() OVER (PARTITION BY part_id, demand_date ORDER BY line_no DESC) = 1
