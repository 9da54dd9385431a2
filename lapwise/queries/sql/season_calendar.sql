SELECT id AS race_id, season,
       row_number() OVER (PARTITION BY season ORDER BY date NULLS FIRST, id) AS round_no,
       count(*) OVER (PARTITION BY season) AS season_races,
       date, location, nolaps, tracklength, availablecompounds,
       replace(location, ' ', '_') || '_' || season AS race_tag
FROM races
