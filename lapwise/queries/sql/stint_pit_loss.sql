SELECT race_id, driver_id, stint_no, pitstopduration,
       CASE WHEN is_last THEN NULL WHEN pitstopduration > 0 THEN pitstopduration ELSE 22 END AS pit_loss
FROM stint_end_laps JOIN last_stint_flag USING (race_id, driver_id, stint_no)
