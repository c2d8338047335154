"""Output path resolution and table writers for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.files import Location


def resolve_output_path(inputs: Inputs, output: str, name: str) -> str:
    """Return the folder path for a named job output.

    A rerun overwrites this folder but not its siblings, so ``InputError`` is raised if it contains any input.
    """
    path = f"{output}/{name}"
    output_prefix = Location(inputs.spark, path).qualified() + "/"
    for input_path in (inputs.folder, *inputs.locations.values()):
        if (Location(inputs.spark, input_path).qualified() + "/").startswith(
            output_prefix
        ):
            raise InputError(f"writing {path} would replace the input {input_path}")
    return path


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = False
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back.

    ``rebalance`` adds a shuffle to produce fewer, evenly sized files when each task has rows for many partitions.
    """
    writer = (df.hint("rebalance", partition_by) if rebalance else df).write
    writer.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _compute_partition_digests(df: DataFrame, partition_by: str) -> dict[object, tuple]:
    """Compute a 128-bit digest per partition that is independent of row order but sensitive to duplicates."""
    columns = [F.col(f"`{name}`") for name in df.columns]
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hashes = [
        F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns)) for seed in (1, 2)
    ]
    digests = df.groupBy(partition_by).agg(
        *[F.sum(row_hash.cast("decimal(28,0)")) for row_hash in row_hashes]
    )
    return {row[0]: row[1:] for row in digests.collect()}


def overwrite_changed_partitions(
    df: DataFrame, path: str, partition_by: str
) -> DataFrame:
    """Like :func:`overwrite_table`, but rewrite only the partitions that changed. Data rows are not shuffled.

    Partitions are compared by content, so a rerun repairs any incomplete write from an interrupted run. Falls
    back to a full overwrite if the table is new, its columns have changed or a partition must be deleted.
    """
    spark = df.sparkSession
    if not Location(spark, f"{path}/_SUCCESS").exists():
        return overwrite_table(df, path, partition_by)
    reader = spark.read.schema(df.schema)
    old_digests = _compute_partition_digests(
        reader.parquet(path).select(*df.columns), partition_by
    )
    new_digests = _compute_partition_digests(df, partition_by)
    if (
        not old_digests
        or old_digests.keys() - new_digests.keys()
        or set(spark.read.parquet(path).columns) != set(df.columns)
    ):
        return overwrite_table(df, path, partition_by)
    if changed_partitions := [
        partition
        for partition, digest in new_digests.items()
        if old_digests.get(partition) != digest
    ]:
        is_changed = F.coalesce(
            F.col(partition_by).isin(changed_partitions),
            F.isnull(partition_by) & F.lit(None in changed_partitions),
        )
        writer = df.filter(is_changed).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path, "overwrite", partition_by)
    return reader.parquet(path).select(*df.columns)
