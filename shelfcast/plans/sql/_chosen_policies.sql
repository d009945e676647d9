-- uses: policy_quantity, _backtest_halves
WITH candidates AS (
    SELECT *, unnest([0.5, 1, 1.5, 2]::DOUBLE[]) AS order_multiplier
    FROM (
        SELECT service_level::DOUBLE AS service_level, z::DOUBLE AS z,
               unnest([0.75, 1, 1.25, 1.5]::DOUBLE[]) AS safety_multiplier
        FROM (VALUES (0.85, 1.0364333894937894), (0.9, 1.2815515655446008), (0.95, 1.6448536269514722),
                     (0.97, 1.8807936081512509)) levels (service_level, z)
    )
), stocked AS (
    SELECT *, quantity_demand - greatest(
               prediction + safety_multiplier * z * demand_std / sqrt(lead_days) + order_multiplier * eoq / 365, 0
           ) AS unmet
    FROM _backtest_halves JOIN policy_quantity USING (part_id, demand_date) JOIN candidates ON side = 'calibration'
), costs AS (
    SELECT demand_pattern, count(*) AS calibration_rows, service_level, z, safety_multiplier, order_multiplier,
           sum(over_cost * greatest(5 * unmet, -unmet)) AS low_cost,
           sum(over_cost * greatest(20 * unmet, -unmet)) AS medium_cost,
           sum(over_cost * greatest(100 * unmet, -unmet)) AS high_cost,
           (low_cost + medium_cost + high_cost) / 3 AS objective_cost
    FROM stocked
    GROUP BY demand_pattern, service_level, z, safety_multiplier, order_multiplier
)
SELECT *
FROM (FROM costs QUALIFY objective_cost <= min(objective_cost) OVER (PARTITION BY demand_pattern) * (1 + 1e-12))
QUALIFY row_number() OVER (PARTITION BY demand_pattern ORDER BY service_level, safety_multiplier, order_multiplier) = 1
