WITH typed_laps AS (
    SELECT l.* REPLACE (
        n.lap_time_s AS laptime, n.race_time_s AS racetime,
        CASE WHEN n.tireage = floor(n.tireage) THEN try_cast(n.tireage AS BIGINT) END AS tireage
    )
    FROM laps l JOIN coerce_numeric n ON n.race_id = l.race_id AND n.lap = l.lapno AND n.position = l.position
), of_races AS (
    SELECT 'races' AS table_name, id AS race_id, NULL AS driver_id, [tracklength] AS reals,
           [season, nolaps, nolapsplanned] AS integers, [date, location, availablecompounds, comment] AS texts FROM races
    UNION ALL
    SELECT 'laps', race_id, driver_id,
           [laptime, racetime, gap, "interval", pitstopduration, startlapprog_vsc, endlapprog_vsc, age_vsc,
            startlapprog_sc, endlapprog_sc, age_sc],
           [driver_id, tireage], [compound, pitintime, nextcompound] FROM typed_laps
    UNION ALL
    SELECT 'starterfields', race_id, driver_id, [speedtrap], [gridposition, resultposition, completedlaps],
           [team, teamcolor, enginemanufacturer, status] FROM starterfields
    UNION ALL
    SELECT 'qualifyings', race_id, driver_id, [q1laptime, q2laptime, q3laptime, speedtrap], [driver_id], [] FROM qualifyings
    UNION ALL
    SELECT 'fcyphases', race_id, NULL, [startracetime, endracetime, startraceprog, endraceprog], [startlap, endlap], [type]
    FROM fcyphases
), published AS (
    SELECT * FROM (
        SELECT season, table_name, driver_id, reals, integers, texts FROM of_races JOIN races ON id = race_id
        UNION ALL
        SELECT season, 'retirements', driver_id, [], [accidents, failures], [] FROM retirements
    )
    WHERE driver_id IS NULL OR driver_id IN (SELECT id FROM drivers)
), cells AS (
    SELECT * FROM published
    UNION ALL
    SELECT DISTINCT season, 'drivers', id, [], [carno], [initials, name] FROM published JOIN drivers ON id = driver_id
), every_table AS (
    SELECT DISTINCT season,
           unnest(['drivers', 'races', 'laps', 'starterfields', 'qualifyings', 'fcyphases', 'retirements']) AS table_name
    FROM races WHERE season IS NOT NULL
)
SELECT season, table_name, count(reals) AS row_count, coalesce(sum(
    len([1 FOR x IN reals IF x IS NULL OR isnan(x)]) + len([1 FOR x IN integers IF x IS NULL]) + len([1 FOR x IN texts IF x IS NULL])
), 0)::BIGINT AS null_cells
FROM every_table LEFT JOIN cells USING (season, table_name) GROUP BY ALL
