-- uses: reorder_recommendations
SELECT part_id, (row_number() OVER urgency)::INT AS urgency_rank, demand_pattern, current_stock, prediction,
       safety_stock, reorder_point, eoq, stockout_risk, risk_level
FROM reorder_recommendations
WINDOW urgency AS (ORDER BY list_position(['high', 'medium', 'low'], risk_level), round(stockout_risk, 6) DESC, part_id)
QUALIFY urgency_rank <= 15
