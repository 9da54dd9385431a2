SELECT driver_id, race_id, row_number() OVER career AS career_race_no, behind_pct,
       avg(behind_pct) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form_pct,
       avg(behind_pct) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS career_pct
FROM green_flag_pace JOIN races ON id = race_id
WHERE date IS NOT NULL
WINDOW career AS (PARTITION BY driver_id ORDER BY date, race_id)
