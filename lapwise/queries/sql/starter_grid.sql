SELECT race_id, driver_id, gridposition, resultposition, team, status FROM starterfields
