"""Number and rank rows without moving a whole table or a large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.storage.scratch import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive row numbers from 1, ascending with nulls last. ``order_by`` must be a unique key.

    Range partitioning keeps partitions balanced even when the leading column is skewed. Rows are
    numbered within each partition, then offset by the row count of the preceding partitions. The
    offset table has one row per shuffle partition.
    """
    ordered = df.orderBy(*[F.asc_nulls_last(column) for column in order_by])
    indexed = ordered.withColumns(
        {"_slice": F.spark_partition_id(), "_counter": F.monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize the sort to give both reads below the same partitioning.
    indexed = materialize(indexed, "numbered")
    partition_stats = indexed.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_counter").alias("last")
    )
    offsets = partition_stats.select(
        "_slice",
        (F.sum("size").over(Window.orderBy("_slice")) - F.col("last")).alias("_shift"),
    )
    with_offsets = indexed.join(F.broadcast(offsets), "_slice")
    return with_offsets.select(
        (F.col("_counter") + F.col("_shift")).alias(output_column), *df.columns
    )


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark also applies the rank limit before the shuffle, so each task emits at most
    ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(output_column, row_number).filter(F.col(output_column) <= n)
