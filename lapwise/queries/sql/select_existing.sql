SELECT season, date, location, nolaps, tracklength, driver_id, driver_code, name AS driver_name, lap, position,
       lap_time_s, race_time_s, compound, tireage, is_pit, pitstopduration, nextcompound, race_id
FROM clean_laps JOIN races r ON r.id = race_id JOIN drivers d ON d.id = driver_id
