SELECT race_id, driver_id, stint_no, count(*) AS fit_laps,
       CASE WHEN count(*) > 1 THEN regr_intercept(lap_time_s, fit_index) ELSE min(lap_time_s) END AS base_pace,
       CASE WHEN count(*) > 1 THEN regr_slope(lap_time_s, fit_index) ELSE 0 END AS deg_rate
FROM pace_laps
GROUP BY ALL
