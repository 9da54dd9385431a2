WITH measured AS (
    SELECT race_id, pitstopduration, c.lap_time_s + lead(c.lap_time_s) OVER drive
                                     - 2 * median(c.lap_time_s) OVER (PARTITION BY race_id, driver_id) AS loss
    FROM clean_laps c JOIN laps_under_fcy USING (race_id, lap, position, driver_id)
    WINDOW drive AS (PARTITION BY race_id, driver_id ORDER BY lap, position)
    QUALIFY is_pit AND NOT under_fcy AND lead(lap) OVER drive = lap + 1 AND NOT lead(is_pit OR under_fcy) OVER drive
)
SELECT location, count(*) AS stops, median(loss) AS median_loss_s, median(pitstopduration) AS median_duration_s,
       median(loss) - 22 AS over_default_s
FROM measured JOIN races ON id = race_id
GROUP BY ALL
