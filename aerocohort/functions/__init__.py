"""Column expressions that never raise on malformed data or depend on the session time zone."""
