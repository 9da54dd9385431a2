SELECT race_id, driver_id, stint_no, lap AS pit_lap, is_pit, pitstopduration, nextcompound
FROM stint_laps
QUALIFY stint_lap = max(stint_lap) OVER (PARTITION BY race_id, driver_id, stint_no)
