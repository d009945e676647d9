-- uses: training_table
WITH measured AS (
    SELECT part_id, count(*) AS row_count, count(nullif(quantity_demand, 0)) AS demand_days,
           var_pop(nullif(quantity_demand, 0)) / pow(avg(nullif(quantity_demand, 0)), 2) AS spread,
           arg_min(demand_pattern, demand_date) AS stated_pattern
    FROM training_table
    GROUP BY part_id
)
SELECT part_id, row_count, demand_days, row_count / nullif(demand_days, 0) AS adi,
       if(spread < 1e-9, 0, spread) AS cv2,
       CASE WHEN demand_days = 0 THEN 'no_demand'
            WHEN round(adi, 9) >= 1.32 THEN if(round(cv2, 9) >= 0.49, 'lumpy', 'intermittent')
            ELSE if(round(cv2, 9) >= 0.49, 'erratic', 'smooth') END AS demand_class,
       stated_pattern,
       stated_pattern = if(demand_class IN ('smooth', 'erratic'), 'regular', 'intermittent') AS pattern_agrees
FROM measured
