-- uses: _record_fields
SELECT page_id, record_pos, snapshot_at,
       texts['id'] AS id,
       texts['name'] AS name,
       texts['parent_id'] AS parent_id,
       texts['description'] AS description
FROM _record_fields
WHERE resource = 'categories'
