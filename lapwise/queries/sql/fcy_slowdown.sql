SELECT location, fcy_types, count(DISTINCT race_id) AS races, count(*) AS laps, count(*) FILTER (is_pit) AS pit_laps,
       median(lap_time_s / median_lap_s) FILTER (NOT is_pit) AS median_ratio
FROM laps_under_fcy JOIN pit_flag USING (race_id, lap, position) JOIN racing_pace USING (race_id, driver_id)
JOIN races ON id = race_id
WHERE fcy_types <> ''
GROUP BY ALL
