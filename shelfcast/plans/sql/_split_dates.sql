-- uses: _complete_rows
WITH dates AS (
    SELECT demand_date, row_number() OVER (ORDER BY demand_date) AS k, count(*) OVER () AS n
    FROM _complete_rows GROUP BY demand_date
), whole AS (
    SELECT demand_date,
           CASE WHEN k <= least(greatest(floor(0.75 * n), 1), n - 1) THEN 'train' ELSE 'test' END AS holdout,
           CASE WHEN k <= least(greatest(floor(0.8 * n), 1), n - 1) THEN 'reference' ELSE 'current' END AS drift
    FROM dates
)
SELECT *,
       CASE WHEN holdout = 'train' THEN NULL
            WHEN row_number() OVER (PARTITION BY holdout ORDER BY demand_date)
                 <= greatest(count(*) OVER (PARTITION BY holdout) // 2, 1) THEN 'calibration'
            ELSE 'evaluation' END AS calibration
FROM whole
