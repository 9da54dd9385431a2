SELECT season, count(DISTINCT race_id) AS races, count(*) AS drives, sum(laps)::BIGINT AS laps,
       sum(stints)::BIGINT AS stints, sum(actual_total_s) AS actual_total_s, sum(pred_total_s) AS pred_total_s
FROM backtest JOIN races ON id = race_id
GROUP BY season
