SELECT race_id, lap, position, driver_id, lag(compound, 1, compound) OVER drive AS previous_compound,
       lag(coalesce(tireage, -1), 1, coalesce(tireage, -1)) OVER drive AS previous_tireage,
       lag(is_pit, 1, false) OVER drive AS after_pit
FROM clean_laps
WINDOW drive AS (PARTITION BY race_id, driver_id ORDER BY lap, position)
