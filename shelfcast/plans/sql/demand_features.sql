-- uses: training_table
SELECT part_id, demand_date, quantity_demand, demand_pattern,
       (isodow(demand_date) - 1)::INT AS day_of_week,
       month(demand_date)::INT AS month,
       weekofyear(demand_date)::INT AS week_of_year,
       (isodow(demand_date) >= 6)::INT AS is_weekend,
       lag(quantity_demand, 7) OVER series AS lag_7,
       lag(quantity_demand, 14) OVER series AS lag_14,
       lag(quantity_demand, 28) OVER series AS lag_28,
       avg(quantity_demand) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
       avg(quantity_demand) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rolling_mean_28,
       coalesce(stddev_samp(quantity_demand) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0)
           AS rolling_std_28,
       category_id, supplier_id, lead_time_days,
       (demand_pattern = 'intermittent')::INT AS demand_pattern_intermittent
FROM training_table
WINDOW series AS (PARTITION BY part_id ORDER BY demand_date)
