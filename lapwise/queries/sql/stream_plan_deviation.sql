SELECT race_id, driver_id, plan_no, count(*) AS laps, max(lapno) AS last_lap,
       sum(laptime_ms / 1000 - pred_lap_s) AS behind_plan_s, avg(abs(laptime_ms / 1000 - pred_lap_s)) AS mae_s
FROM stream_current_laps JOIN score_stint_plans USING (race_id, driver_id)
WHERE laptime_ms > 0 AND lap_seq = lapno
GROUP BY ALL
