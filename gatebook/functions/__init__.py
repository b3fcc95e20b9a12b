"""Column expressions for local times, durations, calendar attributes and optimizer barriers."""
