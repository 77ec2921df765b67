"""DataFrame operators: pure functions of DataFrames and parameters."""
