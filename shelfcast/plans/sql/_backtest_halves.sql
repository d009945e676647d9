-- uses: backtest_frame
SELECT b.*, calibration AS side FROM backtest_frame b JOIN _split_dates USING (demand_date)
