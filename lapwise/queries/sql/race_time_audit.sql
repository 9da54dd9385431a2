SELECT race_id, lap, position, driver_id, race_time_s,
       CASE WHEN lap = 1 THEN lap_time_s
            WHEN lag(lap) OVER drive = lap - 1 THEN lag(race_time_s) OVER drive + lap_time_s END AS expected_s,
       race_time_s - expected_s AS drift_s
FROM clean_laps
WINDOW drive AS (PARTITION BY race_id, driver_id ORDER BY lap, position)
QUALIFY abs(drift_s) > 0.0015
