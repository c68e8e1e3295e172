"""Column expressions for consistent handling of times, codes and missing values across jobs."""
