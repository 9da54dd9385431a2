SELECT race_id, lap, position, s.driver_id, s.stint_no, stint_lap, p.fit_index
FROM stint_laps s LEFT JOIN pace_laps p USING (race_id, lap, position)
