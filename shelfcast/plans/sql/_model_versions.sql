SELECT site_id, model_name, run_id,
       row_number() OVER (PARTITION BY site_id, model_name ORDER BY min((event_at, event_id))) AS version
FROM registry_events
WHERE event_type = 'promote' AND run_id IS NOT NULL
GROUP BY site_id, model_name, run_id
