-- uses: train_test_split
SELECT part_id, demand_date, quantity_demand,
       row_number() OVER (PARTITION BY part_id ORDER BY demand_date) AS place,
       count(*) OVER (PARTITION BY part_id) AS n,
       max(demand_date) OVER (PARTITION BY part_id) AS last_date,
       (SELECT count(*) FROM train_test_split WHERE side = 'test' GROUP BY part_id ORDER BY 1 DESC LIMIT 1) AS h
FROM train_test_split
WHERE side = 'train'
