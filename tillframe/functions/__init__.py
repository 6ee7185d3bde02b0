"""Column expressions shared by all jobs: exact arithmetic, date keys, sort orders and string parsing."""
