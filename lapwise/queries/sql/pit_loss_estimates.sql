SELECT race_id, lap, position, driver_id, lap_time_s, is_pit,
       median(lap_time_s) OVER (
           PARTITION BY race_id, driver_id ORDER BY lap, position ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
       ) AS rolling_med,
       CASE WHEN is_pit THEN lap_time_s - rolling_med END AS pit_loss_est_s
FROM clean_laps
