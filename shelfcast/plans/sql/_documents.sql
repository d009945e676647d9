SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
       row_number() OVER (PARTITION BY site_id, artifact ORDER BY written_at DESC, artifact_id DESC) = 1 AS is_latest
FROM job_artifacts
