SELECT * FROM clean_laps ORDER BY race_id, driver_code NULLS FIRST, driver_id, lap, position
