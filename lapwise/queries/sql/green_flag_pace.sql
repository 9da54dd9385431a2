SELECT a.*, max((a.median_lap_s / b.median_lap_s - 1) * 100) AS behind_pct,
       1 + count(*) FILTER (a.median_lap_s - b.median_lap_s > 1e-6) AS pace_rank
FROM racing_pace a JOIN racing_pace b USING (race_id)
GROUP BY ALL
