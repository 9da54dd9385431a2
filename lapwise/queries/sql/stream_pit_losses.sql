WITH used AS (SELECT * FROM stream_current_laps WHERE laptime_ms > 0)
SELECT s.race_id, s.driver_id, s.lapno, s.pitstopduration, b.laptime_ms AS before_ms, s.laptime_ms AS in_lap_ms,
       o.laptime_ms AS out_lap_ms, in_lap_ms + out_lap_ms - 2 * before_ms AS loss_ms
FROM used s
LEFT JOIN used b ON b.race_id = s.race_id AND b.driver_id = s.driver_id AND b.lapno = s.lapno - 1
LEFT JOIN used o ON o.race_id = s.race_id AND o.driver_id = s.driver_id AND o.lapno = s.lapno + 1
WHERE s.pitstopduration > 0
