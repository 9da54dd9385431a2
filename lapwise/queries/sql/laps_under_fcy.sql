SELECT c.race_id, lap, position, driver_id, lap_time_s, count(f.id) > 0 AS under_fcy,
       coalesce(string_agg(DISTINCT type, ',' ORDER BY type), '') AS fcy_types
FROM clean_laps c LEFT JOIN fcyphases f ON f.race_id = c.race_id AND lap BETWEEN startlap AND endlap
GROUP BY ALL
