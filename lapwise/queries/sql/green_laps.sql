SELECT s.*
FROM stint_laps s JOIN laps_under_fcy USING (race_id, lap, position)
JOIN previous_lap_state USING (race_id, lap, position)
WHERE lap > 3 AND NOT is_pit AND NOT after_pit AND NOT under_fcy
