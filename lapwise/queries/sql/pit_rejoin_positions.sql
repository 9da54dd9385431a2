SELECT c.race_id, c.driver_id, c.lapno, c.position,
       1 + count(*) FILTER (r.race_time_ms <= rejoin_ms) AS rejoin_position,
       arg_max(r.driver_id, r.position) FILTER (r.race_time_ms <= rejoin_ms) AS ahead_driver_id,
       min(rejoin_ms - r.race_time_ms) FILTER (r.race_time_ms <= rejoin_ms) AS ahead_gap_ms,
       arg_min(r.driver_id, r.position) FILTER (r.race_time_ms > rejoin_ms) AS behind_driver_id,
       min(r.race_time_ms - rejoin_ms) FILTER (r.race_time_ms > rejoin_ms) AS behind_gap_ms
FROM (SELECT *, race_time_ms + 22000 AS rejoin_ms FROM race_gaps) c
LEFT JOIN race_gaps r ON r.race_id = c.race_id AND r.lapno = c.lapno AND r.driver_id <> c.driver_id
GROUP BY c.race_id, c.driver_id, c.lapno, c.position
