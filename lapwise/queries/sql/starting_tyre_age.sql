SELECT race_id, driver_id, gridposition, compound,
       if(gridposition BETWEEN 1 AND 10 AND coalesce(compound, '') NOT IN ('I', 'W'), 2, 0)::BIGINT AS start_age
FROM stream_current_laps LEFT JOIN starterfields USING (race_id, driver_id)
WHERE lapno = 1
