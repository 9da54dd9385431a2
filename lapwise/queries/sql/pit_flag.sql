SELECT race_id, lapno AS lap, position, nullif(l.pitstopduration, 'NaN'::DOUBLE) AS pitstopduration,
       coalesce(l.pitstopduration > 0 AND NOT isnan(l.pitstopduration), false) AS is_pit
FROM laps l
