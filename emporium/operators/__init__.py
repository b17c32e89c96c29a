"""Reusable DataFrame operators. Each takes and returns DataFrames and leaves planning to
Spark; none collects rows to the driver."""
