WITH rulings AS (
    SELECT * REPLACE (translate(ruling, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ruling)
    FROM race_rulings
), timed AS (
    SELECT * FROM stream_current_laps WHERE lapno >= 1
), measured AS (
    SELECT d.*, coalesce(
        (SELECT max_by(laps, ruling_id) FROM rulings r WHERE r.race_id = d.race_id AND ruling = 'DISTANCE' AND laps > 0),
        (SELECT nolapsplanned FROM races WHERE id = d.race_id AND nolapsplanned > 0)
    ) AS planned
    FROM driven_laps d
), flagged AS (
    SELECT m.*, least(planned, nolaps) AS distance,
           (SELECT min(crossed_at) FROM timed t WHERE t.race_id = m.race_id AND lapno >= least(planned, nolaps)) AS flag_at
    FROM measured m
), judged AS (
    SELECT f.*,
           (SELECT min(lapno) FROM timed t WHERE t.race_id = f.race_id AND t.driver_id = f.driver_id
            AND (lapno >= distance OR crossed_at >= flag_at)) AS final_lap,
           (SELECT max_by(ruling, ruling_id) FROM rulings r WHERE r.race_id = f.race_id AND r.driver_id = f.driver_id
            AND ruling IN ('DQ', 'REINSTATED')) IS NOT DISTINCT FROM 'DQ' AS is_out
    FROM flagged f
)
SELECT j.race_id, j.driver_id, CASE WHEN is_out THEN 'DQ' WHEN final_lap IS NOT NULL THEN 'F' ELSE 'DNF' END AS status,
       row_number() OVER (
           PARTITION BY j.race_id ORDER BY is_out, coalesce(final_lap, completedlaps) DESC, crossed_at NULLS LAST, j.driver_id
       ) AS resultposition,
       coalesce(final_lap, completedlaps) AS completedlaps, coalesce(planned > nolaps, true) AS provisional
FROM judged j
LEFT JOIN timed t ON t.race_id = j.race_id AND t.driver_id = j.driver_id AND lapno = coalesce(final_lap, completedlaps)
