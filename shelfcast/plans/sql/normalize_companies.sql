-- uses: _record_fields
SELECT page_id, record_pos, snapshot_at,
       texts['id'] AS id,
       texts['name'] AS name,
       flags['is_supplier'] AS is_supplier,
       flags['is_manufacturer'] AS is_manufacturer,
       flags['is_customer'] AS is_customer
FROM _record_fields
WHERE resource = 'companies'
