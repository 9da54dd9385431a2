SELECT race_id, driver_id, driver_code, count(*) AS laps, avg(lap_time_s) AS mean_lap_s FROM clean_laps GROUP BY ALL
