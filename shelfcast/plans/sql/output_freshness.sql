WITH expected AS (
    SELECT site_id, unnest([
        'decision_summary', 'decision_recommendations', 'mlops_loop_summary', 'registry_summary',
        'champion_challenger_comparison'
    ]) AS artifact
    FROM (SELECT DISTINCT site_id FROM job_artifacts)
)
SELECT site_id, artifact, count(written_at) > 0 AS present, max(written_at) AS written_at,
       (epoch_us((SELECT max(written_at) FROM job_artifacts)) - epoch_us(max(written_at))) / 1e6 AS age_seconds
FROM expected LEFT JOIN job_artifacts USING (site_id, artifact)
GROUP BY site_id, artifact
