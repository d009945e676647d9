-- uses: reorder_recommendations, normalize_stock
WITH lots AS (
    SELECT * FROM normalize_stock
    WHERE id IS NOT NULL AND snapshot_at = (SELECT max(snapshot_at) FROM normalize_stock)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, record_pos DESC) = 1
), on_hand AS (
    SELECT part_id, count(*) AS n, sum(quantity) AS total FROM lots WHERE quantity >= 0 GROUP BY part_id
), inputs AS (
    SELECT *, coalesce(n, 0) AS lot_count, coalesce(total, 0) AS live_stock,
           round(live_stock - demand_during_lead_time, 10) AS cover,
           cover / nullif(demand_std_daily * sqrt(greatest(lead_time_days, 0)), 0) AS z
    FROM reorder_recommendations LEFT JOIN on_hand USING (part_id)
), risks AS (
    SELECT *,
           -- The normal tail by Simpson's rule over twelve deviations.
           CASE WHEN lead_time_days <= 0 THEN 0
                WHEN demand_std_daily = 0 THEN (cover < 0)::INT
                WHEN cover = 0 THEN 0.5
                ELSE (z < 0)::INT + CASE WHEN z < 0 THEN -1 ELSE 1 END * 0.004 / 3 / sqrt(2 * pi()) * list_sum([
                    exp(-pow(abs(z) + 0.004 * i, 2) / 2) * CASE WHEN i = 0 THEN 1 ELSE 2 + 2 * (i % 2) END
                    FOR i IN range(3000)
                ]) END AS risk
    FROM inputs
)
SELECT part_id, lot_count, live_stock, reorder_point, eoq, CASE WHEN risk < 1e-9 THEN 0 ELSE risk END AS stockout_risk,
       CASE WHEN risk < 0.2 THEN 'low' WHEN risk > 0.5 THEN 'high' ELSE 'medium' END AS risk_level,
       live_stock < reorder_point - 1e-9 AS needs_reorder
FROM risks
