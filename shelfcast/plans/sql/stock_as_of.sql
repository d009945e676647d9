-- uses: normalize_stock
SELECT movement_id, m.part_id, moved_at, snapshot_at, s.quantity AS stock_quantity, location_id, status
FROM stock_movements m
LEFT JOIN normalize_stock s ON s.part_id = m.part_id AND moved_at BETWEEN snapshot_at AND snapshot_at + INTERVAL 30 DAYS
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY snapshot_at DESC, page_id DESC, record_pos DESC) = 1
