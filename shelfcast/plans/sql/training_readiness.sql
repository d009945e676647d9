-- uses: _complete_rows
WITH staged AS (
    SELECT 'all' AS stage, * FROM demand_features UNION ALL SELECT 'complete', * FROM _complete_rows
), counts AS (
    SELECT stage, count(part_id) AS row_count, count(DISTINCT part_id) AS part_count,
           count(DISTINCT demand_date) AS date_count,
           14 * count(part_id) - count(day_of_week) - count(month) - count(week_of_year) - count(is_weekend)
               - count(lag_7) - count(lag_14) - count(lag_28) - count(rolling_mean_7) - count(rolling_mean_28)
               - count(rolling_std_28) - count(category_id) - count(supplier_id) - count(lead_time_days)
               - count(demand_pattern_intermittent) AS null_cells,
           bool_or(NOT isfinite(quantity_demand)) AS bad_target
    FROM (VALUES ('all'), ('complete')) s (stage) LEFT JOIN staged USING (stage)
    GROUP BY stage
)
SELECT * EXCLUDE (bad_target),
       concat_ws(';', CASE WHEN row_count = 0 THEN 'empty' END, CASE WHEN null_cells > 0 THEN 'null_features' END,
                 CASE WHEN bad_target THEN 'non_finite_target' END,
                 CASE WHEN date_count < 2 THEN 'too_few_dates' END) AS reasons,
       reasons = '' AS passed
FROM counts
