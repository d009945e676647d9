-- uses: contract_failures
WITH expected AS (
    SELECT DISTINCT delivery_id, table_name || '.csv' AS file_name
    FROM (SELECT DISTINCT delivery_id FROM csv_records) JOIN _inventory_columns ON true
), delivered AS (
    SELECT delivery_id, file_name, count(*) FILTER (record_no <> 0) AS records FROM csv_records GROUP BY ALL
), faults AS (
    SELECT delivery_id, file_name, count(*) AS failures, count(DISTINCT record_no) FILTER (record_no <> 0) AS failed
    FROM contract_failures GROUP BY ALL
)
SELECT delivery_id, file_name,
       CASE WHEN records IS NULL THEN 'missing' WHEN failures > 0 THEN 'invalid' ELSE 'valid' END AS status,
       coalesce(records, 0) AS row_count, coalesce(failures, 0) AS failure_count, coalesce(failed, 0) AS failed_rows,
       bool_and(status = 'valid') OVER (PARTITION BY delivery_id) AS delivery_valid
FROM expected LEFT JOIN delivered USING (delivery_id, file_name) LEFT JOIN faults USING (delivery_id, file_name)
