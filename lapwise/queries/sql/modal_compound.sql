SELECT race_id, driver_id, stint_no, mode(compound) AS compound FROM stint_laps GROUP BY race_id, driver_id, stint_no
