-- uses: _profiled_rows
SELECT period, column_name, category_value, count(*) AS value_count,
       count(*) / sum(count(*)) OVER whole AS value_share,
       (sum(count(*) - count(category_value)) OVER whole)::BIGINT AS missing_count
FROM (SELECT period, category_id, supplier_id, COLUMNS('is_weekend|_intermittent')::VARCHAR FROM _profiled_rows)
UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (category_id, supplier_id, is_weekend,
    demand_pattern_intermittent))
GROUP BY period, column_name, category_value
WINDOW whole AS (PARTITION BY period, column_name)
QUALIFY category_value IS NOT NULL
