SELECT * FROM stint_summary ORDER BY race_id, driver_code NULLS FIRST, driver_id, stint_no
