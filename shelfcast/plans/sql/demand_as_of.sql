SELECT movement_id, m.part_id, moved_at, demand_date,
       CASE WHEN isfinite(quantity_demand) THEN quantity_demand END AS quantity_demand, stockout_flag, demand_pattern
FROM stock_movements m
LEFT JOIN demand_history d
    ON d.part_id = m.part_id AND moved_at BETWEEN demand_date::TIMESTAMP AND demand_date + INTERVAL 730 DAYS
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY demand_date DESC, line_no DESC) = 1
