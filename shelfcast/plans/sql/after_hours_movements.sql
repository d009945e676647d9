SELECT DISTINCT movement_id, part_id, moved_at, movement_type, hour(moved_at)::INT AS hour_of_day
FROM stock_movements
WHERE hour(moved_at) < 8 OR hour(moved_at) >= 20
