"""Predefined queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

A query that wraps a job runs the entire job and writes its outputs to a scratch folder. To set the
output location, call the job in :mod:`shiftledger.plans` directly. The ``.sql`` files in ``sql/``
contain equivalent plain SQL implementations, and the tests compare the results of both.
"""

from datetime import date

# Default as-of date for queries.
DEFAULT_RUN_DATE = date(2025, 2, 15)
