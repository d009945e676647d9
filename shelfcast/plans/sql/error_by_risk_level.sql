-- uses: reorder_recommendations
SELECT risk_level, demand_pattern, count(DISTINCT part_id) AS part_count, count(*) AS row_count,
       avg(abs(quantity_demand - prediction)) AS mae, sqrt(avg(pow(quantity_demand - prediction, 2))) AS rmse,
       100 * avg(abs(quantity_demand - prediction) / nullif(quantity_demand, 0)) AS mape
FROM backtest_frame JOIN (SELECT part_id, risk_level FROM reorder_recommendations) USING (part_id)
GROUP BY ALL
