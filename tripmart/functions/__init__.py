"""Column expressions and month arithmetic used across the jobs."""
