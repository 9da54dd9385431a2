SELECT race_id, lap, position, driver_id, c.driver_code, pace_rank, lap_time_s
FROM clean_laps c JOIN fastest_drivers USING (race_id, driver_id)
WHERE race_id IN (SELECT race_id FROM fastest_drivers WHERE pace_rank = 2)
