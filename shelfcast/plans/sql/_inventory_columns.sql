SELECT table_name, kind, unnest(names) AS column_name
FROM (
    VALUES ('part_categories', 'text', ['category_id', 'name', 'parent_id', 'description']),
           ('supplier_master', 'text', ['supplier_id', 'name', 'country']),
           ('supplier_master', 'integer', ['lead_time_days']),
           ('supplier_master', 'number', ['reliability_score']),
           ('part_master', 'text', ['part_id', 'sku', 'name', 'category_id', 'supplier_id', 'demand_pattern']),
           ('part_master', 'integer', ['lead_time_days', 'stockout_flag']),
           ('part_master', 'number', ['unit_cost', 'reorder_point', 'safety_stock', 'current_stock']),
           ('stock_movements', 'text', ['movement_id', 'part_id', 'movement_type', 'reference']),
           ('stock_movements', 'time', ['moved_at']),
           ('stock_movements', 'number', ['quantity']),
           ('demand_history', 'text', ['part_id', 'demand_pattern']),
           ('demand_history', 'date', ['demand_date']),
           ('demand_history', 'integer', ['stockout_flag']),
           ('demand_history', 'number', ['quantity_demand'])
) kinds (table_name, kind, names)
