-- uses: _inventory_columns
-- Every cell of the five inventory tables as text. NaN and infinities are null.
WITH all_rows AS (
    SELECT 'part_categories' AS table_name, row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM part_categories
    UNION ALL BY NAME
    SELECT 'supplier_master' AS table_name, row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM supplier_master
    UNION ALL BY NAME
    SELECT 'part_master' AS table_name, row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM part_master
    UNION ALL BY NAME
    SELECT 'stock_movements' AS table_name, row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM stock_movements
    UNION ALL BY NAME
    SELECT 'demand_history' AS table_name, row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM demand_history
), cells AS (
    FROM all_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_no))))
)
SELECT table_name, row_no, column_name, kind,
       CASE WHEN kind <> 'number' OR isfinite(try_cast(cell AS DOUBLE)) THEN cell END AS cell
FROM cells JOIN _inventory_columns USING (table_name, column_name)
