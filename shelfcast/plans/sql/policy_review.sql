-- uses: policy_evaluation
WITH figures AS (
    SELECT (SELECT count(*) FROM _evaluated_rows) AS evaluation_rows,
           min(reduction_pct) FILTER (policy = 'fixed') AS min_vs_fixed,
           max(reduction_pct) FILTER (policy = 'fixed') AS max_vs_fixed,
           min(reduction_pct) FILTER (is_best_baseline) AS min_vs_baseline,
           max(reduction_pct) FILTER (is_best_baseline) AS max_vs_baseline,
           (SELECT avg(fixed) FROM _evaluated_rows) AS fixed_mean,
           (SELECT avg(optimized) FROM _evaluated_rows) AS optimized_mean
    FROM policy_evaluation
), review AS (
    SELECT *, CASE WHEN fixed_mean = 0 THEN 0 ELSE 100 * (optimized_mean - fixed_mean) / fixed_mean END AS change_pct
    FROM figures
), no_gain AS (
    SELECT scenario FROM policy_evaluation WHERE policy = 'fixed' AND reduction_pct <= 1e-9
), found (warning) AS (
    SELECT 'small_sample' FROM review WHERE evaluation_rows < 1000
    UNION SELECT 'quantity_increase' FROM review WHERE change_pct >= 25
    UNION SELECT 'large_reduction_' || scenario FROM policy_evaluation WHERE is_best_baseline AND reduction_pct >= 50
    UNION SELECT 'no_gain_' || scenario FROM no_gain
    UNION SELECT 'gain_concentrated_high' FROM no_gain WHERE 'high' NOT IN (FROM no_gain)
)
SELECT *, (SELECT coalesce(string_agg(warning, ';' ORDER BY warning), '') FROM found) AS warnings FROM review
