SELECT request_id, r.id AS race_id, season, date, location, nolaps
FROM race_requests JOIN races r USING (season)
WHERE location_like <> ''
  AND translate(location, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      LIKE translate(location_like, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
