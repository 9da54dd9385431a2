SELECT * FROM clean_laps WHERE driver_code IN (SELECT driver_code FROM race_requests)
