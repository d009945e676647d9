-- uses: _categorical_comparison
SELECT column_name, statistic, degrees, unseen_values, p_value, p_value < 0.05 AS drifted
FROM _categorical_comparison
WHERE scope IS NULL
