WITH rules (alert, metric, value, hold, severity) AS (
    VALUES ('target_down', 'up', 0, 60, 'critical'), ('drift_detected', 'drift_detected', 1, 30, 'warning'),
           ('output_missing', 'artifact_available:decision_summary', 0, 300, 'warning')
), samples AS (
    SELECT *, coalesce(sample_value = value, false) AS holds,
           count(*) FILTER (NOT holds) OVER series AS spell, lead(sampled_at) OVER series AS next_at
    FROM (SELECT DISTINCT * FROM metric_samples) JOIN rules USING (metric)
    WINDOW series AS (PARTITION BY site_id, metric ORDER BY sampled_at)
), in_spells AS (
    SELECT *, min(sampled_at) OVER (PARTITION BY site_id, metric, spell) AS started_at FROM samples WHERE holds
)
SELECT site_id, alert, started_at, severity,
       min(sampled_at) FILTER (sampled_at >= started_at + to_seconds(hold)) AS fired_at,
       last(next_at ORDER BY sampled_at) AS resolved_at, count(*) AS sample_count
FROM in_spells
GROUP BY site_id, alert, started_at, severity
HAVING fired_at IS NOT NULL
