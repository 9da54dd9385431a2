WITH seen AS (
    SELECT DISTINCT race_id, driver_id, crossed_at::TIMESTAMP AS t FROM lap_feed
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND crossed_at IS NOT NULL
), marked AS (
    SELECT *, t - lag(t) OVER (PARTITION BY race_id, driver_id ORDER BY t) > INTERVAL 5 MINUTE AS silent FROM seen
)
SELECT race_id, driver_id, min(t) AS first_crossed_at, max(t) AS last_crossed_at, count(*) AS crossings
FROM (SELECT *, count(*) FILTER (silent) OVER (PARTITION BY race_id, driver_id ORDER BY t) AS spell FROM marked)
GROUP BY race_id, driver_id, spell
