SELECT race_id, lapno AS lap, position, coalesce(compound, 'UNK') AS compound,
       coalesce(nextcompound, '') AS nextcompound
FROM laps
