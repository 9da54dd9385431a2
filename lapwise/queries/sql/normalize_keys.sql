SELECT race_id, lapno, position, driver_id FROM laps
