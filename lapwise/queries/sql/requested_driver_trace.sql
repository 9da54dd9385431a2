SELECT request_id, race_id, matched, c.driver_id, c.driver_code, lap, position, c.lap_time_s, is_pit, fcy_types
FROM race_requests q
JOIN pick_race USING (request_id)
JOIN clean_laps c USING (race_id)
JOIN laps_under_fcy USING (race_id, lap, position)
JOIN fastest_drivers f USING (race_id)
WHERE pace_rank = 1 AND (c.driver_code = q.driver_code OR q.driver_code IS NULL AND c.driver_id = f.driver_id)
