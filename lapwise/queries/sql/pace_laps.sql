WITH judged AS (
    SELECT *, NOT is_pit AND lap_time_s < stint_median_s + 3 AS kept,
           NOT bool_or(kept) OVER (PARTITION BY race_id, driver_id, stint_no) AS fallback
    FROM stint_laps JOIN stint_median USING (race_id, driver_id, stint_no)
)
SELECT race_id, lap, position, driver_id, stint_no,
       row_number() OVER (PARTITION BY race_id, driver_id, stint_no ORDER BY lap, position) AS fit_index,
       lap_time_s, stint_median_s, fallback
FROM judged
WHERE kept OR fallback
