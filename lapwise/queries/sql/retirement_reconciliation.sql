WITH results AS (
    SELECT season, driver_id, count(*) AS n, count(*) FILTER (status = 'DNF') AS retired
    FROM starterfields JOIN races ON id = race_id WHERE status IS NOT NULL AND season IS NOT NULL GROUP BY ALL
)
SELECT season, driver_id, coalesce(n, 0) AS starts, coalesce(retired, 0) AS dnfs, accidents, failures,
       accidents / n AS accident_rate, failures / n AS failure_rate,
       CASE WHEN accidents + failures IS NULL THEN 'unreported' WHEN accidents + failures = dnfs THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM results FULL JOIN retirements USING (season, driver_id)
