SELECT race_id, lap AS lapno, position, driver_id, laptime,
       CASE WHEN race_id NOT IN (SELECT id FROM races) THEN 'unknown_race'
            WHEN driver_id IS NULL OR driver_id NOT IN (SELECT id FROM drivers) THEN 'unknown_driver'
            WHEN regexp_full_match(coalesce(laptime, ''), '[ \t\n\v\f\r]*') THEN 'missing_time'
            WHEN lap_time_s IS NULL THEN 'not_a_number' ELSE 'not_positive' END AS reason
FROM race_laps JOIN coerce_numeric USING (race_id, lap, position) ANTI JOIN clean_laps USING (race_id, lap, position)
