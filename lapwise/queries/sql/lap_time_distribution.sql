SELECT race_id, driver_id, driver_code, count(*) AS laps,
       least(min(lap_time_s) FILTER (side IS NULL), q1_s) AS whisker_low_s, q1_s, median_s, q3_s,
       greatest(max(lap_time_s) FILTER (side IS NULL), q3_s) AS whisker_high_s, count(side) AS outliers
FROM fenced_laps
GROUP BY race_id, driver_id, driver_code, q1_s, median_s, q3_s
