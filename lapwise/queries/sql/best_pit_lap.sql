WITH splits AS (
    SELECT a.race_id, a.driver_id, a.stint_no, a.total_laps AS actual_laps, a.total_laps + b.total_laps AS n,
           unnest(range(1, a.total_laps + b.total_laps)) AS k,
           a.base_pace AS base_a, a.deg_rate AS rate_a, b.base_pace AS base_b, b.deg_rate AS rate_b
    FROM stint_models a JOIN stint_end_laps USING (race_id, driver_id, stint_no)
    JOIN stint_models b ON b.race_id = a.race_id AND b.driver_id = a.driver_id AND b.stint_no = a.stint_no + 1
    WHERE is_pit AND a.fit_laps >= 5 AND b.fit_laps >= 5
), costs AS (
    SELECT *, k * base_a + rate_a * k * (k - 1) / 2 + (n - k) * base_b + rate_b * (n - k) * (n - k - 1) / 2 AS time_s,
           max(time_s) FILTER (k = actual_laps) OVER stop AS actual_s
    FROM splits
    WINDOW stop AS (PARTITION BY race_id, driver_id, stint_no)
    QUALIFY time_s <= min(time_s) OVER stop + 1e-6
)
SELECT race_id, driver_id, stint_no, actual_laps, n AS combined_laps, min(k) AS best_laps,
       arg_min(actual_s - time_s, k) AS gain_s
FROM costs GROUP BY ALL
