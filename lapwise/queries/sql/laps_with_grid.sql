SELECT race_id, driver_id, lapno, position, gridposition, resultposition, team, status
FROM laps LEFT JOIN starterfields USING (race_id, driver_id)
