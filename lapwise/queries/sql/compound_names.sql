WITH named AS (
    SELECT *, ['A1', 'A2', 'A3', 'A4', 'A5', 'A6', 'A7'] AS codes,
           CASE WHEN season IN (2014, 2015) THEN ['hard', 'medium', 'soft', 'supersoft']
                WHEN season IN (2016, 2017) THEN ['hard', 'medium', 'soft', 'supersoft', 'ultrasoft']
                WHEN season = 2018 THEN ['superhard', 'hard', 'medium', 'soft', 'supersoft', 'ultrasoft', 'hypersoft']
                WHEN season = 2019 THEN [NULL, 'C1', 'C2', 'C3', NULL, 'C4', 'C5'] END AS labels
    FROM select_existing
)
SELECT race_id, lap, position, season, compound, labels[list_position(codes, compound)] AS compound_name,
       labels[list_position(codes, nextcompound)] AS next_compound_name
FROM named
