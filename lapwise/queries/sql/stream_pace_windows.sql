WITH judged AS (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(crossed_at) > 600000000 AS late,
           CASE WHEN NOT late AND NOT withdrawn AND laptime_ms > 0 THEN laptime_ms END AS pace
    FROM lap_feed WHERE race_id IS NOT NULL AND crossed_at IS NOT NULL
)
SELECT race_id, time_bucket(INTERVAL 5 MINUTE, crossed_at::TIMESTAMP) AS window_start, count(*) AS messages,
       count(*) FILTER (late) AS late_messages, count(pace) AS pace_messages, avg(pace) AS mean_lap_ms,
       min(pace) AS best_lap_ms
FROM judged GROUP BY ALL
