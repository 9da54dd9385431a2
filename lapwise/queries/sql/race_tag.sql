SELECT id AS race_id, replace(location, ' ', '_') || '_' || season AS race_tag,
       left(regexp_replace(race_tag, '[^A-Za-z0-9_-]', '-', 'g'), 120) AS folder_tag
FROM races
