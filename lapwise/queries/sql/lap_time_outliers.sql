SELECT race_id, lap, position, driver_id, lap_time_s, is_pit, side FROM fenced_laps WHERE side IS NOT NULL
