SELECT race_id, driver_id, initials AS driver_code, lap, position, lap_time_s, race_time_s,
       coalesce(compound, 'UNK') AS compound, n.tireage, is_pit, p.pitstopduration,
       coalesce(nextcompound, '') AS nextcompound
FROM race_laps l
JOIN coerce_numeric n USING (race_id, lap, position)
JOIN pit_flag p USING (race_id, lap, position)
JOIN races r ON r.id = race_id
JOIN drivers d ON d.id = driver_id
WHERE lap_time_s > 0
