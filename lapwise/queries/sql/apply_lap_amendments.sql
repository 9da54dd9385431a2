SELECT race_id, lapno, position, driver_id, laptime, racetime, compound, tireage, pitstopduration,
       NULL::BIGINT AS amend_id
FROM laps ANTI JOIN latest_amendments USING (race_id, lapno, position)
UNION ALL
SELECT race_id, lapno, position, a.driver_id, a.laptime, racetime, a.compound, a.tireage, a.pitstopduration, amend_id
FROM latest_amendments a LEFT JOIN laps USING (race_id, lapno, position)
WHERE op = 'U'
