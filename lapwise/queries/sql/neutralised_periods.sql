WITH usable AS (
    SELECT * FROM fcyphases
    WHERE race_id IS NOT NULL AND isfinite(startracetime) AND isfinite(endracetime) AND endracetime > startracetime
), openings AS (
    SELECT DISTINCT race_id, startracetime AS start_s FROM usable a
    WHERE NOT EXISTS (
        SELECT 1 FROM usable b
        WHERE b.race_id = a.race_id AND b.startracetime < a.startracetime AND b.endracetime >= a.startracetime
    )
)
SELECT u.race_id, row_number() OVER (PARTITION BY u.race_id ORDER BY start_s) AS period_no, start_s,
       max(endracetime) AS end_s, end_s - start_s AS duration_s, count(*) AS phases,
       coalesce(string_agg(DISTINCT type, ',' ORDER BY type), '') AS types
FROM usable u ASOF JOIN openings o ON o.race_id = u.race_id AND u.startracetime >= o.start_s
GROUP BY u.race_id, start_s
