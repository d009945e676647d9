-- uses: _inventory_cells
WITH by_row AS (
    SELECT table_name, count(*) AS row_count, count(*) - count(DISTINCT cells) AS duplicate_rows,
           count(*) FILTER (filled = 0) AS empty_rows, sum(len(cells) - filled)::BIGINT AS missing_cells
    FROM (SELECT table_name, row_no, list(cell ORDER BY column_name) AS cells, count(cell) AS filled
          FROM _inventory_cells GROUP BY ALL)
    GROUP BY table_name
), columns AS (
    SELECT table_name, column_name, kind, count(cell) AS different,
           max(n) FILTER (cell IS NOT NULL) / sum(n) AS top_share
    FROM (SELECT table_name, column_name, kind, cell, count(*) AS n FROM _inventory_cells GROUP BY ALL)
    GROUP BY ALL
), by_column AS (
    SELECT table_name, count(*) AS column_count, count(*) FILTER (kind IN ('integer', 'number')) AS numeric_columns,
           count(*) FILTER (different = 0) AS empty_columns, count(*) FILTER (different = 1) AS constant_columns,
           count(*) FILTER (top_share >= 0.95) AS almost_constant_columns
    FROM columns
    GROUP BY table_name
), pairs AS (
    SELECT table_name, avg((a.cell IS NOT DISTINCT FROM b.cell)::INT) AS agreement
    FROM _inventory_cells a JOIN _inventory_cells b USING (table_name, row_no, kind)
    WHERE a.column_name < b.column_name
    GROUP BY table_name, a.column_name, b.column_name
)
SELECT table_name, row_count, column_count, numeric_columns, duplicate_rows, empty_rows, missing_cells, empty_columns,
       constant_columns, almost_constant_columns, count(*) FILTER (agreement = 1) AS duplicate_pairs,
       count(*) FILTER (agreement >= 0.95) AS almost_duplicate_pairs
FROM by_row JOIN by_column USING (table_name) JOIN pairs USING (table_name)
GROUP BY ALL
