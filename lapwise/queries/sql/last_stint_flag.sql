SELECT race_id, driver_id, stint_no, stint_no = max(stint_no) OVER (PARTITION BY race_id, driver_id) AS is_last
FROM stint_end_laps
