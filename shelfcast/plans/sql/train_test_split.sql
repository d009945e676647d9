-- uses: _split_dates
SELECT r.*, holdout AS side FROM _complete_rows r JOIN _split_dates USING (demand_date)
