WITH excesses AS (
    SELECT *, pitstopduration - median(pitstopduration) OVER (PARTITION BY race_id) AS excess
    FROM clean_laps WHERE is_pit
), crews AS (
    SELECT season, team, count(*) AS stops, median(excess) AS median_excess_s, min(excess) AS best_excess_s
    FROM excesses JOIN starterfields USING (race_id, driver_id) JOIN races ON id = race_id
    WHERE team IS NOT NULL GROUP BY ALL
)
SELECT a.*, 1 + count(*) FILTER (a.median_excess_s - b.median_excess_s > 1e-6) AS team_rank
FROM crews a JOIN crews b ON a.season IS NOT DISTINCT FROM b.season
GROUP BY ALL
