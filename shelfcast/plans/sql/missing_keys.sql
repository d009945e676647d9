-- uses: _documents
WITH required (artifact, missing_key) AS (
    SELECT 'security_summary', unnest(['generated_at', 'posture', 'total_events_analyzed', 'anomaly_rate',
           'audit_log_path'])
    UNION ALL
    SELECT 'rollback_manifest', unnest([
        'schema_version', 'timestamp', 'champion_before', 'champion_after', 'candidate_run_id', 'rollback_target',
        'rollback_method', 'metrics_before', 'metrics_after', 'dry_run_available'
    ])
    UNION ALL
    SELECT 'retraining_summary', unnest([
        'schema_version', 'run_id', 'timestamp', 'git_commit', 'mode', 'model_name', 'primary_metric',
        'metric_direction', 'candidate_metric', 'champion_metric', 'absolute_delta', 'relative_delta_pct',
        'promotion_threshold', 'status', 'promoted', 'rejected_reason', 'failure_reason', 'first_run',
        'rollback_target', 'data_reference', 'config_reference', 'model_artifact', 'warnings'
    ])
)
SELECT artifact_id, missing_key, site_id, artifact
FROM _documents JOIN required USING (artifact)
WHERE list_contains(json_keys(document), missing_key) IS NOT true
