SELECT season, strategy, count(*) AS drives, (sum(count(*)) OVER (PARTITION BY season))::BIGINT AS season_drives
FROM drive_strategies JOIN races ON id = race_id
GROUP BY season, strategy
QUALIFY drives * 50 >= season_drives
