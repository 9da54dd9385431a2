SELECT race_id, driver_id, stint_no, compound, total_laps, fit_laps, base_pace, deg_rate, is_last, pit_loss
FROM (SELECT race_id, driver_id, stint_no, compound, count(*) AS total_laps FROM stint_laps GROUP BY ALL)
JOIN stint_fit USING (race_id, driver_id, stint_no)
JOIN last_stint_flag USING (race_id, driver_id, stint_no)
JOIN stint_pit_loss USING (race_id, driver_id, stint_no)
