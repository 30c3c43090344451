"""Column expressions shared by the operators: timestamps, JSON values, record addresses and API responses."""
