"""Workforce planning models, fitted on timecard data using Spark aggregations."""
