SELECT q.request_id, q.season, r.id AS race_id, r.date, r.location, m.race_id IS NOT NULL AS matched
FROM race_requests q
LEFT JOIN races r ON r.season = q.season
LEFT JOIN races_by_location m ON m.request_id = q.request_id AND m.race_id = r.id
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY m.race_id IS NULL, r.date NULLS FIRST, r.id) = 1
