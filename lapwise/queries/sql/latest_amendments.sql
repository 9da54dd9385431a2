SELECT * FROM lap_amendments
WHERE op IN ('U', 'D') AND race_id IS NOT NULL AND lapno IS NOT NULL AND position IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, lapno, position ORDER BY issued_at DESC NULLS LAST, amend_id DESC) = 1
