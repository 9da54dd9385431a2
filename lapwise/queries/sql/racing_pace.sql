SELECT race_id, driver_id, count(*) AS green_laps, median(lap_time_s) AS median_lap_s,
       stddev_samp(lap_time_s) AS sd_lap_s
FROM green_laps GROUP BY ALL
