"""Column expressions for pitch geometry, events, match clocks and JSON strings."""
