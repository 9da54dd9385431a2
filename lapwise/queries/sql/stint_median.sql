WITH sorted AS (
    SELECT race_id, driver_id, stint_no, list(lap_time_s ORDER BY lap_time_s) AS t FROM stint_laps GROUP BY ALL
)
SELECT race_id, driver_id, stint_no, (t[(len(t) + 1) // 2] + t[len(t) // 2 + 1]) / 2 AS stint_median_s FROM sorted
