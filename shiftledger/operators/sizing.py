"""Tune parallelism for workloads where data size is a poor estimate of compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftledger.session import is_local


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses all cores. Clusters may scale up, so they get at least the shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that Spark would otherwise process in too few tasks."""
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)
