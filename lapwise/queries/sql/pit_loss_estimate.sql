SELECT race_id, lap, position, c.driver_id, pitstopduration, pit_loss_est_s
FROM clean_laps c JOIN pit_loss_estimates USING (race_id, lap, position)
WHERE c.is_pit
