-- uses: normalize_stock
SELECT id, snapshot_at, part_id, quantity, location_id, status, batch,
       min(snapshot_at) OVER (PARTITION BY id) AS first_seen_at, snapshot_at = max(snapshot_at) OVER () AS is_current
FROM normalize_stock
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC, page_id DESC, record_pos DESC) = 1
