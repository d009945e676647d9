-- uses: _backtest_halves
WITH widths AS (
    SELECT demand_pattern, count(*) FILTER (side = 'calibration') AS calibration_rows,
           list_sort(list(abs(quantity_demand - prediction)) FILTER (side = 'calibration'))
               [ceil(0.9 * (calibration_rows - 1))::BIGINT + 1] AS residual
    FROM _backtest_halves
    GROUP BY ROLLUP (demand_pattern)
), with_overall AS (
    SELECT *, (SELECT residual FROM widths WHERE demand_pattern IS NULL) AS overall_width FROM widths
)
SELECT demand_pattern, calibration_rows, calibration_rows >= 100 AS own_width,
       CASE WHEN own_width THEN residual ELSE overall_width END AS width, overall_width
FROM with_overall
WHERE demand_pattern IS NOT NULL
