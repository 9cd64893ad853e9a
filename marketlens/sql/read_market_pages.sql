SELECT * EXCLUDE (landed_at) FROM entries
