-- uses: champion_history, latest_runs
WITH registry AS (
    SELECT site_id, max(model_version) AS highest, last(champion_after ORDER BY event_at, event_id) AS previous_champion
    FROM champion_history JOIN (SELECT DISTINCT event_id, event_at FROM registry_events) USING (event_id)
    WHERE model_name = 'demand_forecast'
    GROUP BY site_id
)
SELECT site_id, run_id, coalesce(version, highest + 1, 1) AS model_version,
       CASE WHEN version IS NULL THEN 'registered_new_version' ELSE 'skipped_existing' END AS action,
       previous_champion, greatest(highest, model_version) AS version_count
FROM latest_runs
LEFT JOIN (FROM _model_versions WHERE model_name = 'demand_forecast') USING (site_id, run_id)
LEFT JOIN registry USING (site_id)
WHERE experiment = 'demand_forecast_baseline'
