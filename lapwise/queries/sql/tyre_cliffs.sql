WITH long_stints AS (
    SELECT *, count(*) OVER (PARTITION BY race_id, driver_id, stint_no) AS n FROM pace_laps QUALIFY n >= 10
), trials AS (
    SELECT *, lap_time_s AS y, fit_index AS x, greatest(0, fit_index - k) AS h
    FROM (SELECT *, unnest(generate_series(3, n - 3)) AS k FROM long_stints)
), moments AS (
    SELECT race_id, driver_id, stint_no, n, k, max(lap) FILTER (x = k) AS break_lap, var_pop(x) AS xx, var_pop(h) AS hh,
           var_pop(y) AS yy, covar_pop(x, h) AS xh, covar_pop(x, y) AS xy, covar_pop(h, y) AS hy
    FROM trials GROUP BY race_id, driver_id, stint_no, n, k
), fits AS (
    SELECT *, (xy * hh - hy * xh) / (xx * hh - xh * xh) AS b, (hy * xx - xy * xh) / (xx * hh - xh * xh) AS c,
           n * (yy - b * xy - c * hy) AS sse
    FROM moments
    QUALIFY sse <= min(sse) OVER (PARTITION BY race_id, driver_id, stint_no) + 1e-6
)
SELECT race_id, driver_id, stint_no, n AS fit_laps, k AS break_index, break_lap, b AS rate_before, b + c AS rate_after,
       sse AS broken_sse, n * (yy - xy * xy / xx) AS line_sse
FROM fits
QUALIFY k = min(k) OVER (PARTITION BY race_id, driver_id, stint_no)
