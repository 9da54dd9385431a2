SELECT race_id, lap, position, driver_id, rolling_med FROM pit_loss_estimates
