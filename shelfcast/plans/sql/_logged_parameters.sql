SELECT run_id, entry.key, entry.value
FROM (SELECT run_id, unnest(params) AS entry, generate_subscripts(params, 1) AS place FROM model_runs)
QUALIFY row_number() OVER (PARTITION BY run_id, entry.key ORDER BY place DESC) = 1
