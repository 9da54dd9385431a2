WITH RECURSIVE mates AS (
    SELECT DISTINCT a.driver_id, b.driver_id AS mate_id
    FROM starterfields a JOIN starterfields b USING (race_id, team) WHERE a.driver_id <> b.driver_id
), reached(driver_id, origin) AS (
    SELECT DISTINCT driver_id, driver_id FROM starterfields
    UNION
    SELECT mate_id, origin FROM reached JOIN mates USING (driver_id) WHERE origin < mate_id
)
SELECT driver_id, min(origin) AS network_id, count(*) OVER (PARTITION BY min(origin)) AS network_size,
       (SELECT count(*) FROM mates m WHERE m.driver_id = reached.driver_id) AS teammates
FROM reached GROUP BY driver_id
