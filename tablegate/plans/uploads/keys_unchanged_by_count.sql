SELECT * EXCLUDE (kind) FROM quiet_verdicts WHERE kind = 'quiet_count'
