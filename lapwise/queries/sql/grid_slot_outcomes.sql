WITH first_laps AS (
    SELECT race_id, driver_id, CASE WHEN NOT is_pit AND NOT under_fcy THEN lap_time_s END AS first_s
    FROM laps_under_fcy JOIN pit_flag USING (race_id, lap, position)
    WHERE lap = 1
    QUALIFY position = min(position) OVER (PARTITION BY race_id, driver_id)
)
SELECT gridposition, count(*) AS starts, count(*) FILTER (resultposition = 1) AS wins,
       count(*) FILTER (status = 'DNF') AS dnfs,
       avg(resultposition) AS mean_result, median(first_s - median_lap_s) AS median_start_loss_s
FROM starterfields LEFT JOIN first_laps USING (race_id, driver_id) LEFT JOIN racing_pace USING (race_id, driver_id)
WHERE gridposition >= 1 AND status IS NOT NULL
GROUP BY ALL
