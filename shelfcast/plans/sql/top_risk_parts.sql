-- uses: _scored_movements
SELECT part_id, (row_number() OVER (ORDER BY count(*) DESC, part_id))::INT AS risk_rank, count(*) AS risky_movements
FROM _scored_movements
WHERE risk_level IN ('HIGH', 'CRITICAL')
GROUP BY part_id
QUALIFY risk_rank <= 10
