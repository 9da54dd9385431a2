SELECT race_id, driver_id, team, gridposition, resultposition, status, count(lap) AS laps,
       count(*) FILTER (is_pit) AS pit_laps,
       sum(lap_time_s) AS total_s, avg(lap_time_s) AS mean_lap_s, min(lap_time_s) AS best_lap_s
FROM starterfields LEFT JOIN clean_laps USING (race_id, driver_id)
GROUP BY ALL
