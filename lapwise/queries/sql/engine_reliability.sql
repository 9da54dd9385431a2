WITH runs AS (
    SELECT *, CASE WHEN completedlaps >= 0 AND isfinite(tracklength) AND tracklength > 0
                   THEN completedlaps * tracklength / 1000 END AS km
    FROM starterfields JOIN races ON id = race_id WHERE status IS NOT NULL
)
SELECT season, enginemanufacturer, count(*) AS starts, count(*) FILTER (status = 'DNF') AS dnfs,
       dnfs / starts AS dnf_rate,
       coalesce(sum(km), 0) AS distance_km, distance_km / nullif(count(km) FILTER (status = 'DNF'), 0) AS km_per_dnf
FROM runs GROUP BY season, enginemanufacturer
