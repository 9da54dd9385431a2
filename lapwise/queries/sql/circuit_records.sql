WITH best AS (
    SELECT * FROM select_existing
    WHERE location IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY lap_time_s, lap, position) = 1
), compared AS (
    SELECT *, min(lap_time_s) OVER (
        PARTITION BY location ORDER BY date, race_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS standing
    FROM best
)
SELECT location, row_number() OVER (PARTITION BY location ORDER BY date, race_id) AS record_no,
       race_id, date, driver_id, lap, lap_time_s, standing - lap_time_s AS improvement_s
FROM compared WHERE standing IS NULL OR lap_time_s < standing
