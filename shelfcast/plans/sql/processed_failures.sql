-- uses: normalize_stock
SELECT page_id, record_pos, 'id' AS column_name, snapshot_at, resource, 'missing' AS check_name
FROM _record_fields WHERE resource IN ('parts', 'stock_records', 'categories', 'companies') AND texts['id'] IS NULL
UNION ALL
SELECT page_id, record_pos, 'name', snapshot_at, resource, 'missing'
FROM _record_fields WHERE resource IN ('parts', 'categories', 'companies') AND texts['name'] IS NULL
UNION ALL
SELECT page_id, record_pos, 'quantity', snapshot_at, 'stock_records', CASE WHEN quantity < 0 THEN 'range'
       ELSE 'missing' END
FROM normalize_stock WHERE quantity IS NULL OR quantity < 0
