SELECT id AS phase_id, race_id, type,
       CASE WHEN isfinite(startracetime) THEN round(startracetime * 1000) END AS start_ms,
       CASE WHEN isfinite(endracetime) THEN round(endracetime * 1000) END AS end_ms
FROM fcyphases
