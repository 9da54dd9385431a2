SELECT season, location, compound, count(*) AS stints, avg(total_laps) AS mean_stint_laps,
       avg(deg_rate) AS mean_deg_rate,
       median(deg_rate) AS median_deg_rate, stddev_samp(deg_rate) AS sd_deg_rate
FROM stint_models JOIN races ON id = race_id
WHERE fit_laps >= 5
GROUP BY ALL
