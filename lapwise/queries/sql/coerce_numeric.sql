WITH parsed AS (
    SELECT race_id, lapno AS lap, position,
           [TRY_CAST(regexp_extract(
               t, '^[ \t\n\v\f\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\n\v\f\r]*$', 1
            ) AS DOUBLE)
            FOR t IN [laptime, racetime, tireage]] AS n
    FROM laps
)
SELECT race_id, lap, position,
       CASE WHEN isfinite(n[1]) THEN n[1] END AS lap_time_s,
       CASE WHEN isfinite(n[2]) THEN n[2] END AS race_time_s,
       CASE WHEN isfinite(n[3]) THEN n[3] END AS tireage
FROM parsed
