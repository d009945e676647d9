-- uses: _logged_metrics
WITH logged AS (
    SELECT run_id, r.site_id, max(value) FILTER (key = 'trees_mae') AS champion_mae,
           max(value) FILTER (key = 'series_mae') AS challenger_mae
    FROM model_runs r LEFT JOIN _logged_metrics USING (run_id)
    WHERE experiment = 'demand_forecast_baseline'
    GROUP BY ALL
)
SELECT *, challenger_mae - champion_mae AS delta, -100 * delta / nullif(abs(champion_mae), 0) AS gain_pct,
       CASE WHEN round(gain_pct, 9) >= 5 THEN 'promote_challenger' WHEN round(gain_pct, 9) <= -5 THEN 'keep_champion'
            ELSE 'manual_review' END AS decision
FROM logged
