SELECT DISTINCT * FROM stock_movements WHERE part_id IS NOT NULL AND moved_at IS NOT NULL AND isfinite(quantity)
