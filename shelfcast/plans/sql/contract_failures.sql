-- uses: _inventory_columns
WITH expected AS (
    SELECT table_name || '.csv' AS file_name, column_name, kind FROM _inventory_columns
), records AS (
    SELECT delivery_id, file_name, record_no,
           NOT regexp_full_match(',' || record_text, '(,("([^"]|"")*"([^,"][^,]*)?|[^,"][^,]*)?)*') AS unclosed,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM csv_records
    WHERE file_name IN (SELECT file_name FROM expected)
), files AS (
    SELECT delivery_id, file_name, coalesce(max(fields) FILTER (record_no = 0), []) AS header FROM records GROUP BY ALL
), data AS (
    SELECT *, unclosed OR len(fields) <> len(header) AS malformed
    FROM records JOIN files USING (delivery_id, file_name)
    WHERE record_no <> 0
), cells AS (
    SELECT delivery_id, file_name, record_no, column_name, fields[list_position(header, column_name)] AS cell,
           CASE
               WHEN coalesce(cell, '') = ''
                   THEN CASE WHEN column_name NOT IN ('parent_id', 'description', 'reference') THEN 'missing' END
               WHEN kind IN ('integer', 'number') AND (
                       regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                       AND isfinite(try_cast(cell AS DOUBLE))
                   ) IS NOT true
                   OR kind = 'integer' AND try_cast(cell AS DOUBLE) % 1 <> 0
                   OR kind = 'date' AND NOT regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                   OR kind = 'time' AND NOT regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                   OR kind IN ('date', 'time') AND try_cast(cell AS TIMESTAMP) IS NULL THEN 'type'
               WHEN column_name = 'stockout_flag' AND try_cast(cell AS DOUBLE) NOT IN (0, 1)
                   OR column_name = 'demand_pattern' AND cell NOT IN ('regular', 'intermittent')
                   OR column_name = 'movement_type' AND cell NOT IN ('in', 'out', 'adjustment') THEN 'allowed'
               WHEN kind IN ('integer', 'number') AND column_name <> 'quantity' AND try_cast(cell AS DOUBLE) < 0
                   OR column_name = 'reliability_score' AND try_cast(cell AS DOUBLE) > 1 THEN 'range'
               WHEN column_name = 'country' AND length(cell) < 2 THEN 'length'
           END AS check_name
    FROM data JOIN expected USING (file_name)
    WHERE NOT malformed AND list_contains(header, column_name)
)
SELECT delivery_id, file_name, record_no, column_name, check_name, nullif(cell, '') AS cell_text
FROM cells WHERE check_name IS NOT NULL
UNION ALL
SELECT delivery_id, file_name, record_no, '', 'malformed', NULL FROM data WHERE malformed
UNION ALL
SELECT delivery_id, file_name, 0, column_name, 'missing_column', NULL
FROM files JOIN expected USING (file_name) WHERE NOT list_contains(header, column_name)
UNION ALL
SELECT DISTINCT delivery_id, file_name, 0, column_name, 'extra_column', NULL
FROM (SELECT *, unnest(header) AS column_name FROM files) ANTI JOIN expected USING (file_name, column_name)
