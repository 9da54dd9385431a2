SELECT request_id, coalesce(f.pace_rank, 0) AS pace_rank,
       CASE WHEN race_id IS NULL THEN 'no_races' WHEN driver_id IS NULL THEN 'no_laps' ELSE 'ok' END AS status,
       race_id, matched, driver_id, driver_code, mean_lap_s
FROM pick_race LEFT JOIN fastest_drivers f USING (race_id)
