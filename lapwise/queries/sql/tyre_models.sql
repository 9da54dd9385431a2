WITH usual AS (SELECT race_id, driver_id, median(lap_time_s) AS usual_s FROM clean_laps GROUP BY ALL)
SELECT r.id AS race_id, r.nolapsplanned, compound,
       median(base_pace - usual_s) AS pace, median(deg_rate) AS wear, max(total_laps) AS life
FROM stint_models m
JOIN usual USING (race_id, driver_id)
JOIN races earlier ON earlier.id = m.race_id
JOIN races r ON r.location = earlier.location AND r.season > earlier.season
WHERE fit_laps >= 5 AND regexp_full_match(compound, 'A[1-7]')
  AND list_contains([trim(item, ' ') FOR item IN string_split(r.availablecompounds, ',')], compound)
GROUP BY r.id, r.nolapsplanned, compound
