SELECT race_id, driver_id, lap_seq, stint_no, stint_lap, pred_lap_s FROM actual_vs_predicted
