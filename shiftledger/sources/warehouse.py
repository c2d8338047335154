"""Read flight records from a SQL warehouse over JDBC in balanced partitions."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.errors import InputError, WarehouseError
from shiftledger.operators.relational import require_columns, add_missing_columns
from shiftledger.schemas import FLIGHT_HISTORY_SCHEMA, get_required_columns


@dataclass(frozen=True)
class Warehouse:
    """JDBC settings for the flight table. Credentials go in ``properties``, which is excluded from the repr.

    ``split_column`` is an integer column used to split high-volume days across partitions.
    """

    url: str = field(repr=False)
    schema: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    position_column: str = "crew_position"
    split_column: str = "crew_id"
    max_connections: int = 16
    max_rows_per_fetch: int = 5_000_000

    def __post_init__(self) -> None:
        for name in (self.schema, self.table, self.position_column, self.split_column):
            if not re.fullmatch(r"[A-Za-z_][\w$]*", name):
                raise InputError(f"{name!r} is not a plain SQL name")

    @property
    def qualified_table(self) -> str:
        return f"{self.schema}.{self.table}"


def _to_sql_date_literal(day: date) -> str:
    return f"{{d '{day.isoformat()}'}}"


def build_partition_predicates(
    rows_per_day: Sequence[tuple[date, int]], rows_per_partition: int, split_column: str
) -> list[str]:
    """Build non-overlapping SQL predicates that split all dated rows into partitions of roughly the given size.

    Consecutive low-volume days share a partition, and a day too large for one is bucketed by ``split_column``.
    The first and last date ranges are open-ended, so rows inserted after the count are not missed.
    """
    start_dates: list[date] = []
    range_sizes: list[int] = []
    for day, row_count in sorted(rows_per_day):
        if not range_sizes or range_sizes[-1] + row_count > rows_per_partition:
            start_dates.append(day)
            range_sizes.append(0)
        range_sizes[-1] += row_count

    predicates = []
    for index, size in enumerate(range_sizes):
        bounds = (
            [f"flight_date >= {_to_sql_date_literal(start_dates[index])}"]
            if index
            else []
        )
        bounds += [
            f"flight_date < {_to_sql_date_literal(end)}"
            for end in start_dates[index + 1 : index + 2]
        ]
        num_buckets = math.ceil(size / rows_per_partition)
        for bucket in range(num_buckets):
            bucket_filter = (
                [f"ABS(MOD(COALESCE({split_column}, 0), {num_buckets})) = {bucket}"]
                if num_buckets > 1
                else []
            )
            predicates.append(" AND ".join(bounds + bucket_filter) or "1 = 1")
    return predicates or ["1 = 1"]


def _read_partitioned_jdbc(
    spark: SparkSession, config: Warehouse, filter_sql: str
) -> DataFrame:
    """Read matching rows in parallel. Only daily row counts are collected to the driver, to plan the partitions."""
    url = config.url
    table = config.qualified_table
    properties = {"fetchsize": "10000", **config.properties}
    count_query = f"(SELECT flight_date, COUNT(*) AS records FROM {table} WHERE {filter_sql} GROUP BY flight_date) per_day"
    counts = [
        (day, int(count))
        for day, count in spark.read.jdbc(
            url, count_query, properties=properties
        ).collect()
    ]
    target_rows = math.ceil(sum(count for _, count in counts) / config.max_connections)
    conditions = build_partition_predicates(
        counts, min(target_rows, config.max_rows_per_fetch), config.split_column
    )
    predicates = [f"{filter_sql} AND {condition}" for condition in conditions]
    return spark.read.jdbc(
        url, table, predicates=predicates, properties=properties
    ).coalesce(config.max_connections)


def fetch_crew_records(
    spark: SparkSession,
    config: Warehouse,
    cutoff_date: date = rules.FLIGHT_CUTOFF_DATE,
    position: str = rules.CAPTAIN_POSITION,
) -> DataFrame:
    """Fetch flight records for a crew position after ``cutoff_date``. Both filters are pushed down to the database."""
    escaped_position = position.replace("'", "''")
    filter_sql = f"flight_date > {_to_sql_date_literal(cutoff_date)} AND {config.position_column} = '{escaped_position}'"
    try:
        raw_df = _read_partitioned_jdbc(spark, config, filter_sql)
    except (Py4JJavaError, PySparkException) as error:
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise WarehouseError(
            f"cannot read {config.qualified_table} from the warehouse: {reason}"
        ) from error

    renamed_df = raw_df.withColumnRenamed(config.position_column, "crew_position")
    renamed_df = renamed_df.toDF(*map(str.lower, renamed_df.columns))
    require_columns(
        renamed_df.columns,
        get_required_columns(FLIGHT_HISTORY_SCHEMA),
        config.qualified_table,
    )
    typed_columns = [
        F.col(column.name).cast(column.dataType) for column in FLIGHT_HISTORY_SCHEMA
    ]
    records_df = add_missing_columns(renamed_df, FLIGHT_HISTORY_SCHEMA.names).select(
        typed_columns
    )
    # Many databases ignore case or trailing spaces in string comparisons, so filter again on an exact binary match.
    return records_df.filter(F.col("crew_position").cast("binary") == position.encode())
