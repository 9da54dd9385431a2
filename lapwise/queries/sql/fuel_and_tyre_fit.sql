WITH centred AS (
    SELECT race_id, driver_id, lap - avg(lap) OVER drive AS l, tireage - avg(tireage) OVER drive AS a,
           lap_time_s - avg(lap_time_s) OVER drive AS t
    FROM green_laps WHERE tireage IS NOT NULL
    WINDOW drive AS (PARTITION BY race_id, driver_id)
), effects AS (
    SELECT race_id,
           CASE WHEN sum(l * l) * sum(a * a) > 0 AND sum(l * a) ^ 2 <= 0.9999 * sum(l * l) * sum(a * a)
                THEN sum(l * l) * sum(a * a) - sum(l * a) ^ 2 END AS determinant,
           (sum(l * t) * sum(a * a) - sum(a * t) * sum(l * a)) / determinant AS lap_effect_s,
           (sum(a * t) * sum(l * l) - sum(l * t) * sum(l * a)) / determinant AS age_effect_s
    FROM centred GROUP BY race_id
)
SELECT race_id, count(*) AS fit_laps, count(DISTINCT driver_id) AS drivers, lap_effect_s, age_effect_s,
       sqrt(avg((t - lap_effect_s * l - age_effect_s * a) ^ 2)) AS rmse_s
FROM centred JOIN effects USING (race_id)
GROUP BY ALL
