SELECT site_id, experiment, run_id, start_time, run_status,
       count(*) OVER (PARTITION BY site_id, experiment) AS run_count
FROM model_runs
QUALIFY row_number() OVER (PARTITION BY site_id, experiment ORDER BY start_time DESC, run_id DESC) = 1
