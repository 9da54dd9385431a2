SELECT race_id, driver_id, diff_s, diff_pct FROM backtest
