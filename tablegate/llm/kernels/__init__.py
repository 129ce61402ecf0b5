"""What the corpus jobs compute inside a task, on a bounded slice of its rows."""
