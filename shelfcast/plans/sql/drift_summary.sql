-- uses: _drift_verdicts
SELECT column_name, method, score, threshold, drifted, drifted_share, drifted_share >= 0.5 AS dataset_drift
FROM _drift_verdicts
WHERE scope IS NULL
