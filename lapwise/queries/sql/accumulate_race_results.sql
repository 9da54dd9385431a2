WITH backtests AS (
    SELECT race_id, count(*) AS drives, sum(stints)::BIGINT AS stints, sum(laps)::BIGINT AS compared_laps
    FROM backtest SEMI JOIN requested_driver_backtest USING (race_id, driver_id)
    GROUP BY ALL
), traces AS (
    SELECT race_id, count(*) AS trace_laps FROM driver_trace GROUP BY ALL
)
SELECT race_id, a.race_tag, laps AS exported_laps, least(laps, 12) AS preview_laps, trace_laps, fastest_driver_id,
       coalesce(b.drives, 0) AS drives, coalesce(stints, 0) AS stints, coalesce(compared_laps, 0) AS compared_laps
FROM race_analysis a JOIN traces USING (race_id) LEFT JOIN backtests b USING (race_id)
WHERE race_id IN (SELECT race_id FROM pick_race)
