WITH timed AS (
    SELECT race_id, driver_id, lapno, laptime_ms, (sum(laptime_ms) OVER drive)::BIGINT AS race_time_ms
    FROM stream_current_laps WHERE lapno >= 1 AND laptime_ms > 0
    WINDOW drive AS (PARTITION BY race_id, driver_id ORDER BY lapno)
    QUALIFY row_number() OVER drive = lapno
)
SELECT *, row_number() OVER field AS position, race_time_ms - min(race_time_ms) OVER field AS gap_ms,
       race_time_ms - lag(race_time_ms, 1, race_time_ms) OVER field AS interval_ms
FROM timed
WINDOW field AS (PARTITION BY race_id, lapno ORDER BY race_time_ms, driver_id)
