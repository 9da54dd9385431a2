WITH kept_laps AS (
    SELECT *, NOT is_pit AND lap_time_s < stint_median_s + cut_s AS kept
    FROM stint_laps JOIN stint_median USING (race_id, driver_id, stint_no), unnest([1, 2, 3, 5]::BIGINT[]) AS c(cut_s)
    QUALIFY kept OR NOT bool_or(kept) OVER (PARTITION BY cut_s, race_id, driver_id, stint_no)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cut_s, race_id, driver_id, stint_no ORDER BY stint_lap) AS x
    FROM kept_laps
), lines AS (
    SELECT cut_s, race_id, driver_id, stint_no, if(count(*) > 1, regr_intercept(lap_time_s, x), min(lap_time_s)) AS a,
           if(count(*) > 1, regr_slope(lap_time_s, x), 0) AS b
    FROM numbered GROUP BY ALL
), replays AS (
    SELECT cut_s, default_pit_loss_s, index_origin, race_id, driver_id,
           sum(list_sum([a + b * (i + index_origin) FOR i IN range(total_laps)])
               + CASE WHEN is_last THEN 0 WHEN is_pit THEN pitstopduration ELSE default_pit_loss_s END) AS pred_s
    FROM lines JOIN stint_models USING (race_id, driver_id, stint_no)
    JOIN stint_end_laps USING (race_id, driver_id, stint_no),
         unnest([0, 22, 25]::BIGINT[]) AS l(default_pit_loss_s), unnest([0, 1]::BIGINT[]) AS o(index_origin)
    GROUP BY cut_s, default_pit_loss_s, index_origin, race_id, driver_id
)
SELECT cut_s, default_pit_loss_s, index_origin, count(*) AS drives, avg((pred_s / total_s - 1) * 100) AS mean_diff_pct,
       avg(abs(pred_s / total_s - 1) * 100) AS mean_abs_pct, sqrt(avg((pred_s - total_s) ^ 2)) AS rmse_s
FROM replays JOIN driver_totals USING (race_id, driver_id)
GROUP BY ALL
