SELECT request_id, driver_id,
       CASE WHEN race_id IS NULL THEN 'no_races' WHEN race_id NOT IN (SELECT race_id FROM clean_laps) THEN 'no_laps'
            WHEN driver_id IS NULL THEN 'no_driver' ELSE 'ok' END AS status,
       race_id, matched, stints, actual_total_s, pred_total_s, diff_s, diff_pct
FROM pick_race JOIN race_requests USING (request_id) LEFT JOIN backtest USING (race_id, driver_code)
