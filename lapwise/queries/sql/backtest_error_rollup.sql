SELECT CASE grouping(season, location) WHEN 0 THEN 'location' WHEN 1 THEN 'season' ELSE 'all' END AS level,
       season, location, count(*) AS drives, avg(diff_pct) AS mean_diff_pct, median(abs(diff_pct)) AS median_abs_pct,
       quantile_cont(abs(diff_pct), 0.9) AS p90_abs_pct, sqrt(avg(diff_s * diff_s)) AS rmse_s
FROM backtest JOIN races ON id = race_id
GROUP BY ROLLUP (season, location)
HAVING count(*) > 0
