WITH leader AS (
    SELECT race_id, lapno, race_time_ms AS t1, lag(race_time_ms, 1, 0) OVER (PARTITION BY race_id ORDER BY lapno) AS t0
    FROM race_gaps WHERE position = 1
)
SELECT phase_id, p.race_id, type, s.lapno AS startlap, e.lapno AS endlap,
       s.lapno - 1 + (start_ms - s.t0) / (s.t1 - s.t0) AS startraceprog,
       e.lapno - 1 + (end_ms - e.t0) / (e.t1 - e.t0) AS endraceprog
FROM phase_times p
LEFT JOIN leader s ON s.race_id = p.race_id AND s.t0 <= start_ms AND start_ms < s.t1
LEFT JOIN leader e ON e.race_id = p.race_id AND e.t0 <= end_ms AND end_ms < e.t1
WHERE p.race_id IN (SELECT race_id FROM leader)
