-- uses: routed_forecast
SELECT part_id, (row_number() OVER (ORDER BY round(mae, 9) DESC, part_id))::INT AS error_rank, mae, row_count
FROM (SELECT part_id, avg(abs(quantity_demand - forecast)) AS mae, count(*) AS row_count
    FROM routed_forecast GROUP BY 1)
QUALIFY error_rank <= 10
