SELECT race_id, driver_id, lapno, position, "interval", coalesce(pitstopduration > 0
        AND NOT isnan(pitstopduration), false) AS is_pit
FROM laps
WHERE lapno >= 1 AND driver_id IS NOT NULL
QUALIFY position = min(position) OVER (PARTITION BY race_id, driver_id, lapno)
