WITH marked AS (
    SELECT race_id, driver_id, lapno, laptime_ms / 1000 AS t, coalesce(compound, 'UNK') AS tyre,
           coalesce(pitstopduration > 0, false) AS is_pit,
           tyre IS DISTINCT FROM lag(tyre) OVER drive OR lag(is_pit OR nextcompound <> '') OVER drive AS new_stint
    FROM stream_current_laps WHERE laptime_ms > 0
    WINDOW drive AS (PARTITION BY race_id, driver_id ORDER BY lapno)
), numbered AS (
    SELECT *, count(*) FILTER (new_stint) OVER (PARTITION BY race_id, driver_id ORDER BY lapno) AS stint_no FROM marked
), extents AS (
    SELECT race_id, driver_id, stint_no, tyre AS compound, min(lapno) AS start_lap, max(lapno) AS end_lap,
           count(*) AS total_laps, list(t ORDER BY t) AS sorted
    FROM numbered GROUP BY ALL
), kept_laps AS (
    SELECT *, NOT is_pit AND t < (sorted[(total_laps + 1) // 2] + sorted[total_laps // 2 + 1]) / 2 + 3 AS kept
    FROM numbered JOIN extents USING (race_id, driver_id, stint_no)
    QUALIFY kept OR NOT bool_or(kept) OVER (PARTITION BY race_id, driver_id, stint_no)
)
SELECT race_id, driver_id, stint_no, compound, start_lap, end_lap, total_laps,
       if(count(*) > 1, regr_intercept(t, x), min(t)) AS base_pace, if(count(*) > 1, regr_slope(t, x), 0) AS deg_rate
FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id, stint_no ORDER BY lapno) AS x FROM kept_laps)
GROUP BY ALL
