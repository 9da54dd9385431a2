SELECT race_id, lap, position, c.driver_id, c.driver_code, c.lap_time_s, is_pit, fcy_types
FROM clean_laps c JOIN fastest_drivers USING (race_id, driver_id) JOIN laps_under_fcy USING (race_id, lap, position)
WHERE pace_rank = 1
