WITH chases AS (
    SELECT a.*, b.driver_id AS ahead_driver_id,
           lapno - row_number() OVER (PARTITION BY race_id, a.driver_id, b.driver_id ORDER BY lapno) AS island
    FROM lap_positions a JOIN lap_positions b USING (race_id, lapno)
    WHERE b.position = a.position - 1 AND a."interval" BETWEEN 0 AND 1
)
SELECT race_id, driver_id, min(lapno) AS start_lap, max(lapno) AS end_lap, ahead_driver_id, count(*) AS laps,
       avg("interval") AS mean_interval_s, min("interval") AS min_interval_s
FROM chases GROUP BY race_id, driver_id, ahead_driver_id, island HAVING count(*) >= 3
