WITH tied AS (
    SELECT *, min(mean_lap_s) OVER (PARTITION BY race_id ORDER BY mean_lap_s RANGE 1e-9 PRECEDING) AS tied_mean
    FROM driver_mean_pace
)
SELECT race_id,
       row_number() OVER (PARTITION BY race_id ORDER BY tied_mean, driver_code NULLS LAST, driver_id) AS pace_rank,
       driver_id, driver_code, laps, mean_lap_s
FROM tied
QUALIFY pace_rank <= 4
