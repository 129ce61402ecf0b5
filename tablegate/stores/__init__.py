"""State persisted across runs: loads, upserts, read positions and verdicts. Each store assumes a single writer."""
