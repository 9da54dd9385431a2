WITH fields AS (
    SELECT race_id, count(DISTINCT driver_id) AS drivers, count(*) AS laps, count(*) FILTER (is_pit) AS pit_laps
    FROM clean_laps GROUP BY ALL
), podiums AS (
    SELECT race_id, arg_min(driver_id, pace_rank) AS fastest_driver_id,
           arg_min(mean_lap_s, pace_rank) AS fastest_mean_s,
           string_agg(coalesce(driver_code, '?'), ',' ORDER BY pace_rank) AS fastest_codes
    FROM fastest_drivers GROUP BY ALL
)
SELECT race_id, t.race_tag, drivers, laps, pit_laps,
       (SELECT count(*) FROM fcyphases p WHERE p.race_id = fields.race_id) AS phases,
       fastest_driver_id, fastest_mean_s, fastest_codes,
       (SELECT count(*) FROM lap_time_outliers o WHERE o.race_id = fields.race_id) AS outlier_laps
FROM fields JOIN podiums USING (race_id) JOIN race_tag t USING (race_id)
