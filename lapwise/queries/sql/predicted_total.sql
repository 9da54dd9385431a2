SELECT race_id, driver_id, max(stint_no) AS stints, count(*) AS laps, sum(pred_lap_s) AS pred_total_s
FROM actual_vs_predicted GROUP BY ALL
