-- uses: _usable_movements
SELECT *,
       coalesce(movement_type = 'adjustment' AND quantity < -10, false) AS extreme_negative,
       NOT regexp_full_match(
           coalesce(reference, ''), '[\s\v\x85\p{Z}]*(CYCLE-COUNT|INIT-RECEIPT|[PS]O-\d{4,})[\s\v\x85\p{Z}]*'
       ) AS unknown_reference,
       coalesce(movement_type NOT IN ('in', 'out', 'adjustment'), true) AS bad_type,
       hour(moved_at) < 8 OR hour(moved_at) >= 20 AS after_hours
FROM _usable_movements
