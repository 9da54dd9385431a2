WITH entries AS (SELECT * FROM starterfields LEFT JOIN racing_pace USING (race_id, driver_id))
SELECT season, team, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (a.gridposition >= 1 AND a.gridposition < b.gridposition) AS grid_wins_a,
       count(*) FILTER (b.gridposition >= 1 AND b.gridposition < a.gridposition) AS grid_wins_b,
       count(*) FILTER (a.resultposition >= 1 AND a.resultposition < b.resultposition) AS result_wins_a,
       count(*) FILTER (b.resultposition >= 1 AND b.resultposition < a.resultposition) AS result_wins_b,
       avg((a.median_lap_s / b.median_lap_s - 1) * 100) AS mean_pace_gap_pct
FROM entries a JOIN entries b USING (race_id, team) JOIN races ON id = race_id
WHERE a.driver_id < b.driver_id
GROUP BY ALL
