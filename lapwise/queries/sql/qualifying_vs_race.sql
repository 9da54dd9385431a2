WITH counted AS (
    SELECT race_id, driver_id, position AS quali_position,
           list_min([t FOR t IN [q1laptime, q2laptime, q3laptime] IF isfinite(t) AND t > 0]) AS best_quali_s
    FROM qualifyings
    WHERE driver_id IS NOT NULL AND best_quali_s IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY race_id, driver_id)
)
SELECT counted.*, best_quali_s - min(best_quali_s) OVER (PARTITION BY race_id) AS behind_best_s,
       median_lap_s AS race_pace_s, median_lap_s - best_quali_s AS race_offset_s
FROM counted LEFT JOIN racing_pace USING (race_id, driver_id)
