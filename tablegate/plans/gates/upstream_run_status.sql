SELECT * EXCLUDE (gate_id, kind, updated_at) FROM upstream_verdicts WHERE kind = 'upstream_run'
