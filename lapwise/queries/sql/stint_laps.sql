WITH marked AS (
    SELECT *, row_number() OVER drive = 1 OR compound <> lag(compound) OVER drive OR lag(is_pit) OVER drive
              OR coalesce(tireage, -1) < lag(coalesce(tireage, -1)) OVER drive AS new_stint
    FROM clean_laps
    WINDOW drive AS (PARTITION BY race_id, driver_id ORDER BY lap, position)
), numbered AS (
    SELECT *, count(*) FILTER (new_stint) OVER (PARTITION BY race_id, driver_id ORDER BY lap, position) AS stint_no
    FROM marked
)
SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, stint_no ORDER BY lap, position) AS stint_lap
FROM numbered
