-- uses: train_test_split
SELECT part_id, count(*) AS train_rows, stddev_pop(quantity_demand) AS demand_std
FROM train_test_split
WHERE side = 'train'
GROUP BY part_id
