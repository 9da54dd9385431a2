SELECT race_id, lap, position, driver_id, stint_no, lap_time_s FROM stint_laps
