SELECT race_id, driver_id, string_agg(compound, '-' ORDER BY stint_no) AS strategy
FROM stint_laps WHERE new_stint GROUP BY ALL
