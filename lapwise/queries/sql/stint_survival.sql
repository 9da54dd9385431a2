WITH lengths AS (
    SELECT compound, total_laps AS stint_laps,
           (sum(count(*)) OVER (PARTITION BY compound ORDER BY total_laps DESC))::BIGINT AS at_risk,
           count(*) FILTER (pitstopduration > 0) AS stopped, count(*) - stopped AS censored
    FROM stint_summary GROUP BY compound, total_laps
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY compound ORDER BY stint_laps) AS survival FROM lengths
