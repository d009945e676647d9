-- uses: document_checks, missing_keys, sensitive_terms
WITH faults (artifact_id, check_name, detail) AS (
    SELECT artifact_id, 'unusable_body', status FROM document_checks WHERE status != 'ok'
    UNION ALL SELECT artifact_id, 'missing_key', missing_key FROM missing_keys
    UNION ALL SELECT artifact_id, 'sensitive_term', term FROM sensitive_terms
)
SELECT *
FROM faults JOIN (
    SELECT artifact_id, site_id, artifact,
           row_number() OVER (PARTITION BY site_id, artifact ORDER BY written_at DESC, artifact_id DESC) = 1 AS is_latest
    FROM job_artifacts
) USING (artifact_id)
