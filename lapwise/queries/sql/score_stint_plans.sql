SELECT race_id, driver_id, plan_no, row_number() OVER race AS lap_seq, stint_no, stint_lap,
       base_pace + deg_rate * (stint_lap - 1)
           + if(stint_lap = total_laps AND pit_loss > 0 AND NOT isnan(pit_loss), pit_loss, 0) AS pred_lap_s,
       sum(pred_lap_s) OVER race AS pred_race_time_s
FROM (SELECT *, unnest(generate_series(1, total_laps)) AS stint_lap FROM stint_plans)
WINDOW race AS (PARTITION BY race_id, driver_id, plan_no ORDER BY stint_no, stint_lap)
