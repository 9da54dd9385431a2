SELECT * RENAME (lapno AS lap) FROM laps
