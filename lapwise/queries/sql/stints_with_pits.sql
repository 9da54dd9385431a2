SELECT race_id, driver_id, stint_no, start_lap, end_lap, coalesce(pitstopduration > 0, false) AS ends_in_pit,
       pitstopduration, pit_loss_est_s, nextcompound
FROM stint_summary
