-- uses: _usable_movements
SELECT movement_id, part_id, quantity,
       CASE lower(regexp_replace(movement_type, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'))
           WHEN 'in' THEN 0 WHEN 'out' THEN 1 WHEN 'adjustment' THEN 2 ELSE 3 END AS movement_type_encoded,
       (isodow(moved_at) - 1)::INT AS day_of_week, (isodow(moved_at) >= 6)::INT AS is_weekend,
       CASE WHEN count(*) OVER part < 3 OR min(quantity) OVER part = max(quantity) OVER part THEN 0
            ELSE (quantity - avg(quantity) OVER part) / stddev_samp(quantity) OVER part END AS quantity_zscore_per_part,
       count(*) OVER part < 3 AS thin_part
FROM _usable_movements
WINDOW part AS (PARTITION BY part_id)
