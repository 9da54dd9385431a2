SELECT race_id, driver_id, lapno, phase_id, type,
       greatest((start_ms - (race_time_ms - laptime_ms)) / laptime_ms, 0) AS start_share,
       least((end_ms - (race_time_ms - laptime_ms)) / laptime_ms, 1) AS end_share
FROM race_gaps JOIN phase_times USING (race_id)
WHERE end_ms > start_ms AND start_ms < race_time_ms AND end_ms > race_time_ms - laptime_ms
