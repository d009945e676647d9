SELECT run_id, site_id, entry.key, CASE WHEN isfinite(entry.value) THEN entry.value END AS value
FROM (SELECT run_id, site_id, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS place FROM model_runs)
QUALIFY row_number() OVER (PARTITION BY run_id, entry.key ORDER BY place DESC) = 1
