-- uses: _numeric_comparison, _categorical_comparison
WITH measured AS (
    SELECT *, 'wasserstein' AS metric, 'ks' AS test FROM _numeric_comparison
    UNION ALL BY NAME
    SELECT *, 'jensen_shannon' AS metric, 'chi_square' AS test FROM _categorical_comparison
), judged AS (
    SELECT scope, column_name, reference_rows, current_rows, metric AS method, score, 0.1::DOUBLE AS threshold,
           score >= 0.1 AS drifted
    FROM measured WHERE reference_rows > 1000
    UNION ALL
    SELECT scope, column_name, reference_rows, current_rows, test, p_value, 0.05, p_value < 0.05
    FROM measured WHERE reference_rows <= 1000
)
SELECT *, avg(drifted::INT) OVER (PARTITION BY scope) AS drifted_share FROM judged
