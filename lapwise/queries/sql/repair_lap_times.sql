WITH counted AS (
    SELECT race_id, driver_id, lap AS lapno, position,
           CASE WHEN lap_time_s > 0 THEN lap_time_s END AS took, CASE WHEN race_time_s > 0 THEN race_time_s END AS ended
    FROM race_laps JOIN coerce_numeric USING (race_id, lap, position)
    WHERE lap >= 1 AND driver_id IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY race_id, driver_id, lap)
), considered AS (
    SELECT race_id, driver_id, lapno FROM counted
    UNION SELECT race_id, driver_id, lapno - 1 FROM counted WHERE lapno > 1
), spans AS (
    SELECT c.*, own.position,
           coalesce(own.ended, n.ended - n.took) - CASE WHEN c.lapno = 1 THEN 0 ELSE p.ended END AS span
    FROM considered c
    LEFT JOIN counted own ON (own.race_id, own.driver_id, own.lapno) = (c.race_id, c.driver_id, c.lapno)
    LEFT JOIN counted p ON (p.race_id, p.driver_id, p.lapno) = (c.race_id, c.driver_id, c.lapno - 1)
    LEFT JOIN counted n ON (n.race_id, n.driver_id, n.lapno) = (c.race_id, c.driver_id, c.lapno + 1)
    WHERE own.took IS NULL
)
SELECT race_id, driver_id, lapno, position, CASE WHEN span > 1e-6 THEN span END AS lap_time_s FROM spans
