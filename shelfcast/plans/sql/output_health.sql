-- uses: output_freshness, _documents
WITH findings AS (
    SELECT site_id,
           max(json_extract(document, '$.steps.drift.dataset_drift_detected')) FILTER (artifact = 'mlops_loop_summary')
               AS flag,
           max(document) FILTER (artifact = 'champion_challenger_comparison') AS comparison
    FROM _documents
    WHERE is_latest
    GROUP BY site_id
)
SELECT site_id, outputs_present, CASE outputs_present WHEN 5 THEN 'ok' WHEN 0 THEN 'unavailable'
       ELSE 'degraded' END AS status,
       CASE WHEN json_type(flag) = 'BOOLEAN' THEN flag::BOOLEAN END AS drift_detected,
       CASE WHEN json_type(comparison) IS DISTINCT FROM 'OBJECT' THEN 'no_comparison'
            WHEN (comparison ->> 'decision') IN ('promote_challenger', 'keep_champion', 'manual_review')
                THEN comparison ->> 'decision'
            ELSE 'unknown' END AS decision
FROM (SELECT site_id, count(*) FILTER (present) AS outputs_present FROM output_freshness GROUP BY site_id)
JOIN findings USING (site_id)
