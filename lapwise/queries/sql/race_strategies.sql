SELECT race_id, strategy, count(*) AS drivers, min(resultposition) AS best_result, avg(resultposition) AS mean_result,
       avg(gridposition - resultposition) FILTER (gridposition >= 1) AS mean_places_gained
FROM drive_strategies JOIN starterfields USING (race_id, driver_id)
WHERE status = 'F'
GROUP BY ALL
