WITH totals AS (
    SELECT race_id, driver_id, plan_no, count(DISTINCT stint_no) AS stints, count(*) AS laps,
           sum(pred_lap_s) AS pred_total_s
    FROM score_stint_plans GROUP BY ALL HAVING isfinite(pred_total_s)
)
SELECT a.*, 1 + count(*) FILTER (a.pred_total_s - b.pred_total_s > 1e-6) AS plan_rank,
       max(a.pred_total_s - b.pred_total_s) AS behind_best_s
FROM totals a JOIN totals b USING (race_id, driver_id, laps)
GROUP BY ALL
