SELECT race_id, driver_id, driver_code, min(lap) AS first_lap, max(lap) AS last_lap, sum(lap_time_s) AS total_s
FROM clean_laps GROUP BY ALL
