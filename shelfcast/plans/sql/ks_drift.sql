-- uses: _numeric_comparison
SELECT column_name, reference_rows, current_rows, statistic, p_value, p_value < 0.05 AS drifted
FROM _numeric_comparison
WHERE scope IS NULL
