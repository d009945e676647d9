-- uses: demand_as_of, stock_as_of
SELECT d.*, snapshot_at, stock_quantity, location_id, status FROM demand_as_of d JOIN stock_as_of USING (movement_id)
