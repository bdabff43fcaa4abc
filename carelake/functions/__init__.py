"""Column expressions over packed observation strings, and SQL functions."""
