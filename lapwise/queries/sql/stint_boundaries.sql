SELECT race_id, lap, position, driver_id, compound, tireage, after_pit
FROM stint_laps JOIN previous_lap_state USING (race_id, lap, position, driver_id)
WHERE new_stint
