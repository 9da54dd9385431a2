SELECT race_id, driver_id,
       row_number() OVER (PARTITION BY race_id ORDER BY last_lap DESC, crossed_at NULLS LAST, driver_id) AS position,
       last_lap, crossed_at, compound, best_lap_ms, pit_stops
FROM (
    SELECT race_id, driver_id, max(lapno) AS last_lap, arg_max_null(crossed_at, lapno) AS crossed_at,
           arg_max_null(compound, lapno) AS compound, min(laptime_ms) FILTER (laptime_ms > 0) AS best_lap_ms,
           count(*) FILTER (pitstopduration > 0) AS pit_stops
    FROM stream_current_laps WHERE lapno >= 1 GROUP BY race_id, driver_id
)
