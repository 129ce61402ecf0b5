SELECT * EXCLUDE (by_deadline, kind) FROM watch_intervals WHERE NOT by_deadline AND kind = 'interval_ratio'
