SELECT race_id, lap, position, driver_id, compound, tireage, is_pit, new_stint, stint_no FROM stint_laps
