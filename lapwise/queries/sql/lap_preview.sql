SELECT race_id,
       row_number() OVER (PARTITION BY race_id ORDER BY driver_code NULLS FIRST, driver_id, lap, position) AS row_no,
       driver_id, driver_code, lap, lap_time_s, compound, tireage, is_pit
FROM clean_laps
QUALIFY row_no <= 12
