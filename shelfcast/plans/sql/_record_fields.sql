-- uses: _raw_records
-- Every field of every resource. Each has a list of paths, of which the first with a value counts.
WITH fields (field, paths) AS (
    VALUES ('id', ['pk', 'id']), ('name', ['name']), ('description', ['description']), ('ipn', ['IPN', 'ipn']),
           ('category_id', ['category.pk', 'category.id', 'category']), ('part_id', ['part.pk', 'part.id', 'part']),
           ('location_id', ['location.pk', 'location.id', 'location']),
           ('parent_id', ['parent.pk', 'parent.id', 'parent']),
           ('quantity', ['quantity']), ('status', ['status']), ('batch', ['batch']), ('active', ['active']),
           ('virtual', ['virtual']), ('is_supplier', ['is_supplier']), ('is_manufacturer', ['is_manufacturer']),
           ('is_customer', ['is_customer'])
), chosen AS (
    SELECT *, [json_extract(record, '$.' || path) FOR path IN paths IF json_type(record,
           '$.' || path) <> 'NULL'][1] AS value
    FROM _raw_records JOIN fields ON true
)
SELECT page_id, record_pos, snapshot_at, resource,
       map(list(field), list(CASE WHEN json_type(value) NOT IN ('ARRAY', 'OBJECT') THEN nullif(value ->> '$', '') END))
           AS texts,
       map(list(field), list(CASE WHEN json_type(value) = 'BOOLEAN' THEN value::BOOLEAN END)) AS flags
FROM chosen
GROUP BY ALL
