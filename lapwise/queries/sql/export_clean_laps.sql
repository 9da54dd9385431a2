SELECT season, nullif(date, '') AS date, nullif(location, '') AS location, nolaps, tracklength, driver_id,
       nullif(driver_code, '') AS driver_code, nullif(driver_name, '') AS driver_name, lap, position,
       lap_time_s, race_time_s, compound, tireage, is_pit, pitstopduration, nextcompound,
       gridposition, resultposition, race_id
FROM select_existing LEFT JOIN starterfields USING (race_id, driver_id)
