-- uses: _record_fields
SELECT page_id, record_pos, snapshot_at,
       texts['id'] AS id,
       texts['part_id'] AS part_id,
       CASE WHEN regexp_full_match(texts['quantity'], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN texts['quantity']::DOUBLE END AS quantity,
       texts['location_id'] AS location_id,
       texts['status'] AS status,
       texts['batch'] AS batch
FROM _record_fields
WHERE resource = 'stock_records'
