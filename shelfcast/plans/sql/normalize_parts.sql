-- uses: _record_fields
SELECT page_id, record_pos, snapshot_at,
       texts['id'] AS id,
       texts['name'] AS name,
       texts['description'] AS description,
       texts['ipn'] AS ipn,
       texts['category_id'] AS category_id,
       flags['active'] AS active,
       flags['virtual'] AS virtual
FROM _record_fields
WHERE resource = 'parts'
