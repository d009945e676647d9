-- uses: _logged_metrics, _logged_parameters
WITH compared AS (
    SELECT r.run_id, r.site_id, run_status, candidate.value AS candidate_metric, champion.value AS champion_metric,
           run_status <> 'FAILED' AND validation_passed IS true AND candidate_metric IS NOT NULL AS eligible,
           CASE WHEN eligible THEN candidate_metric - champion_metric END AS delta,
           CASE direction.value WHEN 'higher_is_better' THEN 100 ELSE -100 END * delta / nullif(abs(champion_metric), 0)
               AS gain_pct
    FROM model_runs r
    LEFT JOIN _logged_parameters named ON named.run_id = r.run_id AND named.key = 'primary_metric'
    LEFT JOIN _logged_parameters direction ON direction.run_id = r.run_id AND direction.key = 'metric_direction'
    LEFT JOIN _logged_metrics candidate
        ON candidate.run_id = r.run_id AND candidate.key = 'candidate_' || coalesce(named.value, 'mae')
    LEFT JOIN _logged_metrics champion ON champion.run_id = r.run_id AND champion.key = 'champion_metric'
    WHERE experiment = 'demand_forecast_retraining'
)
SELECT * EXCLUDE (run_status, eligible),
       CASE WHEN run_status = 'FAILED' THEN 'failed' WHEN NOT eligible THEN 'rejected'
            WHEN champion_metric IS NULL THEN 'first_run_promoted' WHEN round(gain_pct, 9) >= 5 THEN 'promoted'
            ELSE 'rejected' END AS status,
       status LIKE '%promoted' AS promoted
FROM compared
