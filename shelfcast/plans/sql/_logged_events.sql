-- uses: _scored_movements, after_hours_movements
-- The audit log without its time and its free wording.
SELECT 'SYSTEM_CHECK' AS event_type, 'INFO' AS severity, 'system' AS actor, NULL AS part_id, NULL AS movement_id
UNION ALL
SELECT 'SYSTEM_CHECK', 'WARNING', 'system', NULL, NULL FROM _scored_movements HAVING count(*) < 20
UNION ALL
SELECT 'STOCK_MOVEMENT', 'INFO', 'batch_job', part_id, movement_id
FROM _scored_movements SEMI JOIN after_hours_movements USING (movement_id)
UNION ALL
SELECT 'RISK_SCORE_GENERATED', CASE risk_level WHEN 'HIGH' THEN 'WARNING' WHEN 'CRITICAL' THEN 'CRITICAL'
       ELSE 'INFO' END,
       'system', part_id, movement_id
FROM _scored_movements
UNION ALL
SELECT 'DATA_QUALITY_ISSUE', 'INFO', 'system', part_id, NULL FROM _scored_movements GROUP BY part_id HAVING count(*) < 3
