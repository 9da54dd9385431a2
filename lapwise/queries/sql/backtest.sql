SELECT race_id, driver_id, driver_code, first_lap, last_lap, laps, stints, total_s AS actual_total_s, pred_total_s,
       pred_total_s - total_s AS diff_s, (pred_total_s / total_s - 1) * 100 AS diff_pct
FROM driver_totals JOIN predicted_total USING (race_id, driver_id)
