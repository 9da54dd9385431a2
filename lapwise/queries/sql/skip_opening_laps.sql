SELECT * FROM clean_laps WHERE lap > 3
