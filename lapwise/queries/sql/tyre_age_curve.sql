WITH losses AS (
    SELECT *, lap_time_s - first(lap_time_s) OVER (PARTITION BY race_id, driver_id, stint_no ORDER BY stint_lap) AS loss
    FROM green_laps
)
SELECT compound, floor(tireage)::BIGINT AS tyre_age, count(*) AS laps, avg(loss) AS mean_loss_s,
       median(loss) AS median_loss_s
FROM losses WHERE tireage >= 0 GROUP BY ALL
