-- uses: training_table
WITH chosen AS (
    SELECT * FROM training_table
    WHERE part_id IN (SELECT DISTINCT part_id FROM training_table ORDER BY part_id LIMIT 10)
)
SELECT * FROM chosen
WHERE demand_date IN (SELECT DISTINCT demand_date FROM chosen ORDER BY demand_date LIMIT 90)
