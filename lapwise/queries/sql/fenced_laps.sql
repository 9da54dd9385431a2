WITH boxes AS (
    SELECT race_id, driver_id, quantile_cont(lap_time_s, 0.25) AS q1_s, median(lap_time_s) AS median_s,
           quantile_cont(lap_time_s, 0.75) AS q3_s
    FROM skip_opening_laps GROUP BY ALL
)
SELECT *, CASE WHEN q1_s - 1.5 * (q3_s - q1_s) - lap_time_s > 1e-9 THEN 'fast'
               WHEN lap_time_s - (q3_s + 1.5 * (q3_s - q1_s)) > 1e-9 THEN 'slow' END AS side
FROM skip_opening_laps JOIN boxes USING (race_id, driver_id)
