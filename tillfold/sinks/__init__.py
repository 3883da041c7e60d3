"""Table writers for run outputs, persistent tables updated by merge, and scratch storage."""
