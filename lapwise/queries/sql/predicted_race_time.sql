SELECT race_id, driver_id, lap_seq, pred_race_time_s FROM actual_vs_predicted
