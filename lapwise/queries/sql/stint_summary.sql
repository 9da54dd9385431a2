SELECT race_id, s.driver_id, season, location, driver_code, stint_no, compound, min(lap) AS start_lap,
       max(lap) AS end_lap, count(*) AS total_laps, avg(s.lap_time_s) AS avg_lap_s, max(lap) AS pit_lap,
       arg_max_null(pitstopduration, stint_lap) AS pitstopduration,
       arg_max_null(pit_loss_est_s, stint_lap) AS pit_loss_est_s, arg_max(nextcompound, stint_lap) AS nextcompound
FROM stint_laps s JOIN pit_loss_estimates USING (race_id, lap, position) JOIN races ON id = race_id
GROUP BY ALL
