-- uses: backtest_frame
WITH errors AS (
    SELECT part_id, count(*) AS row_count, avg(abs(quantity_demand - moving_average_7)) AS champion_mae,
           avg(abs(quantity_demand - series)) AS challenger_mae,
           CASE WHEN champion_mae >= 1e-9 THEN 100 * (champion_mae - challenger_mae) / champion_mae END AS gain
    FROM backtest_frame
    GROUP BY part_id
)
SELECT * EXCLUDE (gain), CASE WHEN abs(gain) < 1e-9 THEN 0 ELSE gain END AS gain_pct,
       CASE WHEN round(gain, 6) >= 5 THEN 'promote_challenger' WHEN round(gain, 6) <= -5 THEN 'keep_champion'
            ELSE 'manual_review' END AS decision
FROM errors
