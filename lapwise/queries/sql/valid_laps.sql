SELECT race_id, lap, position, driver_id, lap_time_s
FROM race_laps JOIN coerce_numeric USING (race_id, lap, position)
WHERE lap_time_s > 0
