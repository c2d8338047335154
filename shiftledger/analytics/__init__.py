"""Data quality checks and analyses that support the reports. Each takes DataFrames and returns a DataFrame."""
