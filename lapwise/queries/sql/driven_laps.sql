WITH driven AS (SELECT race_id, driver_id, max(lapno) AS n FROM stream_current_laps WHERE lapno >= 1 GROUP BY ALL)
SELECT race_id, driver_id, coalesce(n, 0) AS completedlaps, max(n) OVER (PARTITION BY race_id) AS nolaps,
       nolaps - coalesce(n, 0) AS laps_down, s.driver_id IS NOT NULL AS is_starter
FROM driven FULL JOIN starterfields s USING (race_id, driver_id)
QUALIFY nolaps IS NOT NULL
