-- uses: _split_dates
SELECT split_name, side, min(demand_date) AS first_date, max(demand_date) AS last_date,
       count(DISTINCT demand_date) AS date_count, count(*) AS row_count
FROM (FROM _split_dates UNPIVOT (side FOR split_name IN (holdout, drift, calibration)))
JOIN _complete_rows USING (demand_date)
GROUP BY ALL
