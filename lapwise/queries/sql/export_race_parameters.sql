WITH stored AS (
    SELECT * REPLACE (CASE WHEN isfinite(pit_loss) AND pit_loss > 0 THEN pit_loss ELSE 0 END AS pit_loss) FROM stint_models
), drives AS (
    SELECT race_id, driver_id, list(compound ORDER BY stint_no) AS compounds,
           sum(list_sum([base_pace + deg_rate * lap FOR lap IN range(total_laps)]) + pit_loss) AS pred_total_s
    FROM stored GROUP BY ALL
)
SELECT d.race_id, d.driver_id, location, nolapsplanned, CASE WHEN isfinite(tracklength) THEN tracklength END AS tracklength,
       (SELECT count(*) FROM neutralised_periods p WHERE p.race_id = d.race_id) AS periods,
       team, gridposition, best_quali_s, accident_rate, failure_rate, compounds, pred_total_s
FROM drives d
JOIN races r ON r.id = d.race_id
LEFT JOIN starterfields s ON s.race_id = d.race_id AND s.driver_id = d.driver_id
LEFT JOIN qualifying_vs_race q ON q.race_id = d.race_id AND q.driver_id = d.driver_id
LEFT JOIN retirement_reconciliation t ON t.season = r.season AND t.driver_id = d.driver_id
