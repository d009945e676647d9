-- uses: _split_dates
-- Each complete row twice: in the scope of its category, and in the null scope of all rows.
SELECT *, unnest([category_id, NULL]) AS scope FROM _complete_rows JOIN _split_dates USING (demand_date)
