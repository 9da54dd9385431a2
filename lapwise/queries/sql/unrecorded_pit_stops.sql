WITH marked AS (
    SELECT c.*, under_fcy, lead(lap) OVER drive = lap + 1 AS has_out_lap,
           nextcompound <> '' OR coalesce(has_out_lap AND lead(tireage) OVER drive < tireage, false) AS changes,
           median(c.lap_time_s) OVER (PARTITION BY race_id, c.driver_id) AS usual
    FROM clean_laps c JOIN laps_under_fcy USING (race_id, lap, position)
    WINDOW drive AS (PARTITION BY race_id, c.driver_id ORDER BY lap, position)
), paired AS (
    SELECT *, CASE WHEN has_out_lap THEN lead(lap_time_s) OVER drive END AS out_lap_s,
           lap_time_s + out_lap_s - 2 * usual AS loss,
           loss > 1e-6 AND NOT under_fcy AND NOT lead(is_pit OR changes OR under_fcy) OVER drive AS counts
    FROM marked
    WINDOW drive AS (PARTITION BY race_id, driver_id ORDER BY lap, position)
), pit_lanes AS (
    SELECT race_id, median(pitstopduration) AS race_s FROM clean_laps WHERE is_pit GROUP BY ALL
)
SELECT race_id, lap, position, driver_id, lap_time_s AS in_lap_s, out_lap_s,
       CASE WHEN counts THEN loss ELSE coalesce(race_s, 22.0) END AS est_duration_s,
       CASE WHEN counts THEN 'laps' WHEN race_s IS NOT NULL THEN 'race' ELSE 'default' END AS source
FROM paired LEFT JOIN pit_lanes USING (race_id)
WHERE changes AND NOT is_pit
