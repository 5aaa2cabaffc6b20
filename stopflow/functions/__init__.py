"""Column expressions: text cleaning, keys, calendars, measures and geometry."""
