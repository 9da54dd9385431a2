WITH raced AS (
    SELECT race_id, driver_id, b.lapno, a.position AS was, b.position AS now
    FROM lap_positions a JOIN lap_positions b USING (race_id, driver_id)
    WHERE b.lapno = a.lapno + 1 AND NOT a.is_pit AND NOT b.is_pit
), passes AS (
    SELECT race_id, a.driver_id, count(DISTINCT lapno) AS n, count(*) FILTER (a.was > b.was AND a.now < b.now) AS made,
           count(*) FILTER (a.was < b.was AND a.now > b.now) AS suffered
    FROM raced a JOIN raced b USING (race_id, lapno) GROUP BY ALL
)
SELECT race_id, driver_id, coalesce(n, 0) AS raced_laps, coalesce(made, 0) AS passes_made,
       coalesce(suffered, 0) AS passes_suffered
FROM (SELECT DISTINCT race_id, driver_id FROM lap_positions) LEFT JOIN passes USING (race_id, driver_id)
