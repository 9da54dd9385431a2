SELECT race_id, compound, count(*) AS laps, count(DISTINCT driver_id) AS drivers, min(lapno) AS first_lap
FROM laps JOIN races ON id = race_id
WHERE availablecompounds IS NOT NULL AND compound IS NOT NULL
  AND (compound = '' OR NOT list_contains([trim(item, ' ')
          FOR item IN string_split(availablecompounds, ',')], compound))
GROUP BY ALL
