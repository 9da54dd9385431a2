SELECT id AS race_id, season, date, location, nolaps, tracklength, availablecompounds FROM races
