-- uses: _model_versions
WITH RECURSIVE events AS (
    SELECT *, CASE WHEN event_type = 'promote' THEN version END AS model_version,
           row_number() OVER (PARTITION BY site_id, model_name ORDER BY event_at, event_id) AS place
    FROM (SELECT DISTINCT * FROM registry_events) LEFT JOIN _model_versions USING (site_id, model_name, run_id)
), replay (site_id, model_name, place, champion_before, champion_after, rollback_target) AS (
    SELECT DISTINCT site_id, model_name, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM events
    UNION ALL
    SELECT e.site_id, e.model_name, e.place, champion_after,
           CASE WHEN model_version IS NOT NULL THEN model_version
                WHEN event_type = 'rollback' AND confirmed AND rollback_target IS NOT NULL THEN rollback_target
                ELSE champion_after END,
           CASE WHEN model_version IS NOT NULL OR event_type IN ('reject', 'fail') THEN champion_after
                ELSE rollback_target END
    FROM replay r JOIN events e ON e.site_id = r.site_id AND e.model_name = r.model_name AND e.place = r.place + 1
)
SELECT event_id, site_id, model_name, event_type, model_version, champion_before, champion_after, rollback_target
FROM events JOIN replay USING (site_id, model_name, place)
