"""Checks for join fan-out, dropped lines and unmapped values in the manually maintained lookups and title rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.functions.aggregates import total_hours
from shiftledger.functions.dates import year_month
from shiftledger.operators.classification import Lookups, add_match_flags
from shiftledger.operators.relational import null_safe_join, union_by_name
from shiftledger.schemas import HOURS, WORK_DATE


def lookup_problems(lookups: Lookups, strict: bool = False) -> DataFrame:
    """Return one row per lookup, key and problem: ``repeated_key``, ``null_key`` or ``no_target``.

    With ``strict``, raise ``InputError`` on duplicate keys, which would fan out joins and inflate hours.
    """
    bin_keys = lookups.hour_bins.selectExpr("bin_key", "true AS target").distinct()
    codes = null_safe_join(
        lookups.time_codes, bin_keys, {"as_code_key": "bin_key"}, "left"
    )
    lookup_specs = [
        ("time_codes", codes, ["hour_type_name", "time_code_name"], "target"),
        ("hour_bins", lookups.hour_bins, ["bin_key"], "as_categories"),
        ("stations", lookups.stations, ["dept_name"], "station"),
    ]
    lookup_rows = union_by_name(
        table.selectExpr(
            f"'{name}' AS lookup",
            *[
                f"CAST({column} AS STRING) AS key_{position}"
                for position, column in zip((1, 2), [*key_cols, "NULL"])
            ],
            " OR ".join(f"{column} IS NULL" for column in key_cols) + " AS null_key",
            f"{target_col} IS NULL AS no_target",
        )
        for name, table, key_cols, target_col in lookup_specs
    )
    key_stats = lookup_rows.groupBy("lookup", "key_1", "key_2").agg(
        F.nullif(F.count("*"), F.lit(1)).alias("repeated_key"),
        F.count_if("null_key").alias("null_key"),
        F.count_if("no_target").alias("no_target"),
    )
    problems = key_stats.unpivot(
        ["lookup", "key_1", "key_2"], None, "problem", "row_count"
    ).filter("row_count > 0")
    if strict and (duplicates := problems.filter("problem = 'repeated_key'").take(5)):
        examples = "; ".join(
            f"{row.lookup} ({row.key_1}, {row.key_2})" for row in duplicates
        )
        raise InputError(
            f"repeated lookup keys would multiply hours, among them {examples}"
        )
    return problems.select("lookup", "problem", "key_1", "key_2", "row_count")


def line_fates(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Summarize monthly lines and hours by outcome: reported, or dropped at a given classification step."""
    outcome = (
        F.when(~F.col("has_code"), "unknown_code")
        .when(~F.col("has_bin"), "no_bin")
        .when(~F.col("has_station"), "no_station")
        .when(~F.col("has_department"), "no_department")
        .otherwise("reported")
    )
    by_outcome = add_match_flags(lines, lookups).groupBy(
        year_month(WORK_DATE).alias("year_month"), outcome.alias("fate")
    )
    totals = by_outcome.agg(
        F.count("*").alias("line_count"), total_hours().alias("hours")
    )
    monthly_line_count = F.sum("line_count").over(Window.partitionBy("year_month"))
    return totals.withColumn("line_share", F.col("line_count") / monthly_line_count)


def unmapped_values(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Return unmapped code pairs, cost centres and job titles, with the line count, hours and headcount for each."""
    unpivoted = add_match_flags(lines, lookups).selectExpr(
        "employee_id",
        WORK_DATE,
        HOURS,
        """stack(3,
            'code_pair', has_code, hour_type_name, time_code_name,
            'dept', has_station, CAST(dept AS STRING), NULL,
            'job_desc', has_department, job_desc, NULL
        ) AS (kind, is_mapped, value_1, value_2)""",
    )
    return (
        unpivoted.filter("NOT is_mapped")
        .groupBy("kind", "value_1", "value_2")
        .agg(
            F.count("*").alias("line_count"),
            total_hours().alias("hours"),
            F.count_distinct("employee_id").alias("employees"),
            F.min(WORK_DATE).alias("first_date"),
            F.max(WORK_DATE).alias("last_date"),
        )
    )
