WITH driven AS (
    SELECT race_id, driver_id, max(lapno) AS highest, count(*) AS n, count(DISTINCT lapno) AS different
    FROM laps WHERE lapno >= 1 AND driver_id IS NOT NULL GROUP BY ALL
)
SELECT race_id, driver_id, coalesce(highest, 0) AS last_lap, coalesce(highest - different, 0) AS missing_laps,
       coalesce(n - different, 0) AS repeated_laps, s.driver_id IS NOT NULL AS is_starter, completedlaps
FROM driven FULL JOIN starterfields s USING (race_id, driver_id)
WHERE race_id IN (SELECT race_id FROM driven)
  AND (missing_laps > 0 OR repeated_laps > 0 OR NOT is_starter OR completedlaps <> last_lap)
