WITH uses(table_name, column_name, keys) AS (
    SELECT 'laps', 'race_id', list(race_id) FROM laps
    UNION ALL SELECT 'laps', 'driver_id', list(driver_id) FROM laps
    UNION ALL SELECT 'starterfields', 'race_id', list(race_id) FROM starterfields
    UNION ALL SELECT 'starterfields', 'driver_id', list(driver_id) FROM starterfields
    UNION ALL SELECT 'qualifyings', 'race_id', list(race_id) FROM qualifyings
    UNION ALL SELECT 'qualifyings', 'driver_id', list(driver_id) FROM qualifyings
    UNION ALL SELECT 'fcyphases', 'race_id', list(race_id) FROM fcyphases
    UNION ALL SELECT 'retirements', 'driver_id', list(driver_id) FROM retirements
), parents(column_name, id) AS (
    SELECT 'race_id', id FROM races UNION ALL SELECT 'driver_id', id FROM drivers
), cells AS (
    SELECT table_name, column_name, true AS present, unnest(keys) AS id FROM uses
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(c.id) AS null_rows,
       count(c.id) FILTER (p.id IS NULL) AS orphan_rows, count(DISTINCT c.id) FILTER (p.id IS NULL) AS orphan_keys
FROM (SELECT table_name, column_name FROM uses)
LEFT JOIN cells c USING (table_name, column_name) LEFT JOIN parents p USING (column_name, id)
GROUP BY table_name, column_name
