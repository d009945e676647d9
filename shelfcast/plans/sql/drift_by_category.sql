-- uses: _drift_verdicts
SELECT scope AS category_id, column_name, reference_rows, current_rows, method, score, drifted,
       avg(drifted::INT) OVER (PARTITION BY scope) AS drifted_share,
       avg(drifted::INT) OVER (PARTITION BY scope) >= 0.5 AS category_drift
FROM _drift_verdicts
WHERE scope IS NOT NULL AND column_name <> 'category_id'
