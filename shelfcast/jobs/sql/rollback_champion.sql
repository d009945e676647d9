-- uses: missing_keys
WITH judged AS (
    SELECT site_id, mode, document,
           CASE WHEN artifact_id IS NULL THEN 'no_manifest'
                WHEN artifact_id IN (SELECT artifact_id FROM missing_keys) THEN 'invalid'
                WHEN json_type(document, '$.rollback_target') NOT IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN 'no_target'
                WHEN mode = 'dry_run' THEN 'dry_run'
                ELSE 'executed' END AS outcome
    FROM (SELECT site_id, unnest(['dry_run', 'confirmed']) AS mode FROM (SELECT DISTINCT site_id FROM job_artifacts))
    LEFT JOIN (FROM _documents WHERE is_latest AND artifact = 'rollback_manifest') USING (site_id)
)
SELECT site_id, mode, outcome,
       CASE WHEN outcome IN ('dry_run', 'executed') THEN document ->> 'rollback_target' END AS rollback_target,
       outcome = 'executed' AND (document ->> 'rollback_method') IS DISTINCT FROM 'manifest_only' AS champion_moved,
       coalesce(json_array_length(document, '$.history'), 0)::BIGINT + (outcome = 'executed')::INT AS history_length
FROM judged
