-- uses: _monitored_rows
WITH counts AS (
    SELECT scope, column_name, count(*) FILTER (drift = 'reference') AS old, count(*) - old AS new
    FROM (SELECT scope, drift, category_id, supplier_id, COLUMNS('is_weekend|_intermittent')::VARCHAR
        FROM _monitored_rows)
    UNPIVOT (value FOR column_name IN (category_id, supplier_id, is_weekend, demand_pattern_intermittent))
    GROUP BY scope, column_name, value
), shares AS (
    SELECT *, old / sum(old) OVER whole AS p, new / sum(new) OVER whole AS q, p * sum(new) OVER whole AS expected
    FROM counts
    WINDOW whole AS (PARTITION BY scope, column_name)
    QUALIFY sum(old) OVER whole > 0 AND sum(new) OVER whole > 0
), measures AS (
    SELECT scope, column_name, sum(old)::BIGINT AS reference_rows, sum(new)::BIGINT AS current_rows,
           count(*) AS value_count,
           sqrt(greatest(sum(p * ln(2 * nullif(p, 0) / (p + q))) + sum(q * ln(2 * nullif(q, 0) / (p + q))), 0) / 2)
               AS score,
           sum(pow(new - expected, 2) / nullif(expected, 0)) AS statistic,
           count(*) FILTER (old > 0) - 1 AS degrees, count(*) FILTER (old = 0) AS unseen_values
    FROM shares
    GROUP BY scope, column_name
), tails AS (
    SELECT *, CASE WHEN unseen_values > 0 THEN 0
                   WHEN degrees = 0 OR statistic = 0 THEN 1
                   ELSE 1 - list_sum([
                       exp((degrees / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(degrees / 2 + k + 1))
                       FOR k IN range(statistic::BIGINT + 200)
                   ]) END AS tail
    FROM measures
)
SELECT *, CASE WHEN tail < 1e-9 THEN 0 ELSE tail END AS p_value FROM tails
