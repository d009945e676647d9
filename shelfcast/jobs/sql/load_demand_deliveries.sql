-- uses: contract_failures
WITH records AS (
    SELECT delivery_id, file_name, record_no,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM csv_records ANTI JOIN contract_failures USING (delivery_id, file_name, record_no)
    WHERE file_name = 'demand_history.csv'
), accepted AS MATERIALIZED (
    SELECT r.*, h.fields AS header
    FROM records r JOIN records h ON h.delivery_id = r.delivery_id AND h.record_no = 0
    WHERE r.record_no <> 0
)
SELECT fields[list_position(header, 'part_id')] AS part_id,
       fields[list_position(header, 'demand_date')]::DATE AS demand_date,
       fields[list_position(header, 'quantity_demand')]::DOUBLE AS quantity_demand,
       fields[list_position(header, 'stockout_flag')]::DOUBLE::BIGINT AS stockout_flag,
       fields[list_position(header, 'demand_pattern')] AS demand_pattern,
       delivery_id, record_no
FROM accepted
QUALIFY row_number() OVER (PARTITION BY part_id, demand_date ORDER BY delivery_id DESC, record_no DESC) = 1
