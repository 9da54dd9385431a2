WITH shares AS (
    SELECT race_id, driver_id, lapno,
           min(start_share) FILTER (type = 'VSC') AS startlapprog_vsc,
           max(end_share) FILTER (type = 'VSC') AS endlapprog_vsc,
           min(start_share) FILTER (type = 'SC') AS startlapprog_sc,
           max(end_share) FILTER (type = 'SC') AS endlapprog_sc
    FROM fcy_lap_progress GROUP BY ALL
)
SELECT race_id, lapno, position, driver_id, g.laptime_ms / 1000 AS laptime, race_time_ms / 1000 AS racetime,
       gap_ms / 1000 AS gap, interval_ms / 1000 AS "interval", c.compound,
       lapno - coalesce((
           SELECT max(e.lapno) FROM stream_current_laps e
           WHERE e.race_id = g.race_id AND e.driver_id = g.driver_id AND e.lapno < g.lapno AND e.nextcompound <> ''
       ), -start_age) AS tireage,
       pitstopduration, nextcompound, startlapprog_vsc, endlapprog_vsc, startlapprog_sc, endlapprog_sc
FROM race_gaps g
JOIN stream_current_laps c USING (race_id, driver_id, lapno)
JOIN starting_tyre_age USING (race_id, driver_id)
LEFT JOIN shares USING (race_id, driver_id, lapno)
