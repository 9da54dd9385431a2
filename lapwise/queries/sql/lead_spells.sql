WITH leaders AS (
    SELECT *, lapno - row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lapno) AS island
    FROM laps WHERE position = 1 AND lapno >= 1 AND driver_id IS NOT NULL
)
SELECT race_id, row_number() OVER (PARTITION BY race_id ORDER BY min(lapno)) AS spell_no, driver_id,
       min(lapno) AS start_lap, max(lapno) AS end_lap, count(*) AS laps,
       arg_max(coalesce(pitstopduration > 0 AND NOT isnan(pitstopduration), false), lapno) AS ended_in_pits
FROM leaders GROUP BY race_id, driver_id, island
