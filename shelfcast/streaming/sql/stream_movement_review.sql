-- uses: _movement_faults
SELECT movement_id, part_id, moved_at, quantity, extreme_negative, unknown_reference, bad_type, after_hours
FROM _movement_faults
WHERE extreme_negative OR unknown_reference OR bad_type OR after_hours
