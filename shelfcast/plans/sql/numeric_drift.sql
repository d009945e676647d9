-- uses: _numeric_comparison
SELECT column_name, distance, reference_std, score, score >= 0.1 AS drifted FROM _numeric_comparison WHERE scope IS NULL
