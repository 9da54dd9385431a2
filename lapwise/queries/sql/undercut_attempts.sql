WITH attempts AS (
    SELECT s.race_id, s.driver_id, s.lapno AS pit_lap, rival.driver_id AS rival_id, min(answer.lapno) AS rival_pit_lap
    FROM lap_positions s
    JOIN lap_positions own ON own.race_id = s.race_id AND own.driver_id = s.driver_id AND own.lapno = s.lapno - 1
    JOIN lap_positions rival ON rival.race_id = s.race_id AND rival.lapno = own.lapno
            AND rival.position = own.position - 1
    JOIN lap_positions answer ON answer.race_id = s.race_id AND answer.driver_id = rival.driver_id
    WHERE s.is_pit AND answer.is_pit AND answer.lapno >= s.lapno
    GROUP BY ALL
)
SELECT t.*, a.position AS position_after, b.position AS rival_position_after, a.position < b.position AS succeeded
FROM attempts t
LEFT JOIN lap_positions a ON a.race_id = t.race_id AND a.driver_id = t.driver_id AND a.lapno = rival_pit_lap + 1
LEFT JOIN lap_positions b ON b.race_id = t.race_id AND b.driver_id = t.rival_id AND b.lapno = rival_pit_lap + 1
WHERE rival_pit_lap - pit_lap BETWEEN 1 AND 5
