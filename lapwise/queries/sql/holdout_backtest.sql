WITH split AS (
    SELECT *, count(*) OVER (PARTITION BY race_id, driver_id, stint_no) AS n FROM pace_laps QUALIFY n >= 6
), trained AS (
    SELECT race_id, driver_id, stint_no, count(*) AS train_laps, regr_intercept(lap_time_s, fit_index) AS base_pace,
           regr_slope(lap_time_s, fit_index) AS deg_rate, avg(lap_time_s) AS flat
    FROM split WHERE fit_index <= 2 * n // 3 GROUP BY ALL
)
SELECT race_id, driver_id, stint_no, train_laps, count(*) AS test_laps, base_pace, deg_rate,
       avg(base_pace + deg_rate * fit_index - lap_time_s) AS bias_s,
       avg(abs(base_pace + deg_rate * fit_index - lap_time_s)) AS mae_s, avg(abs(flat - lap_time_s)) AS flat_mae_s
FROM split JOIN trained USING (race_id, driver_id, stint_no)
WHERE fit_index > train_laps
GROUP BY ALL
