SELECT l.race_id, season, date, location, nolaps, tracklength,
       l.driver_id, initials AS driver_code, name AS driver_name, lapno AS lap,
       l.* EXCLUDE (race_id, driver_id, lapno), gridposition, resultposition, team, status
FROM laps l
JOIN races r ON r.id = l.race_id
JOIN drivers d ON d.id = l.driver_id
LEFT JOIN starterfields s ON s.race_id = l.race_id AND s.driver_id = l.driver_id
