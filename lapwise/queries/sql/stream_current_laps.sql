SELECT race_id, driver_id, lapno, msg_id, laptime_ms, compound,
       nullif(pitstopduration, 'NaN'::DOUBLE) AS pitstopduration,
       nextcompound, crossed_at::TIMESTAMP AS crossed_at
FROM lap_feed
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lapno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lapno ORDER BY msg_id DESC) = 1 AND NOT withdrawn
