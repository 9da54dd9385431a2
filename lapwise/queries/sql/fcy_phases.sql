SELECT race_id, startlap AS start_lap, endlap AS end_lap, type FROM fcyphases
