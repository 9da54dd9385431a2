SELECT race_id, driver_id, row_number() OVER drive AS lap_seq, lap, stint_no, stint_lap, lap_time_s,
       base_pace + deg_rate * (stint_lap - 1) + if(stint_lap = total_laps, coalesce(pit_loss, 0), 0) AS pred_lap_s,
       lap_time_s - pred_lap_s AS residual_s,
       sum(lap_time_s) OVER drive AS actual_race_time_s, sum(pred_lap_s) OVER drive AS pred_race_time_s
FROM stint_laps JOIN stint_models USING (race_id, driver_id, stint_no)
WINDOW drive AS (PARTITION BY race_id, driver_id ORDER BY lap, position)
