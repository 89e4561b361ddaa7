"""Column expressions shared by the jobs (dates, effective-date arguments, stamps)."""
