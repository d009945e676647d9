-- uses: _categorical_comparison
SELECT column_name, value_count, score, score >= 0.1 AS drifted FROM _categorical_comparison WHERE scope IS NULL
