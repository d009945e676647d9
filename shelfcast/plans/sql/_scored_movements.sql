-- uses: _movement_faults
-- The risk scores without their explanations, whose wording is free.
WITH profiled AS (
    SELECT *,
           CASE WHEN min(quantity) OVER part = max(quantity) OVER part THEN 0.000001
                ELSE stddev_samp(quantity) OVER part END AS part_std,
           count(*) OVER (part ORDER BY moved_at::DATE RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS nearby_count
    FROM _movement_faults
    WINDOW part AS (PARTITION BY part_id)
), fired AS (
    SELECT *,
           [quantity > (3 + 1e-9) * part_std, extreme_negative, nearby_count >= 3, unknown_reference, bad_type]
               AS fires,
           coalesce(list_sum(list_where([0.35, 0.25, 0.2, 0.1, 0.1], fires)), 0) AS score,
           list_where(['RULE_QUANTITY_SPIKE', 'RULE_EXTREME_NEGATIVE', 'RULE_REPEATED_REVERSAL',
                       'RULE_UNKNOWN_REFERENCE', 'RULE_DATA_QUALITY'], fires) AS names
    FROM profiled
)
SELECT movement_id, part_id, moved_at, movement_type, quantity, part_std, nearby_count, score::DOUBLE AS risk_score,
       CASE WHEN score < 0.3 THEN 'LOW' WHEN score <= 0.6 THEN 'MEDIUM' WHEN score <= 0.85 THEN 'HIGH'
            ELSE 'CRITICAL' END AS risk_level,
       nullif(array_to_string(names, ';'), '') AS rules, names[1] AS rule_triggered
FROM fired
