"""SparkSession setup with configuration tuned for these jobs.

The settings never affect results: every job also runs in a caller-provided session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that must be set before Spark starts.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and jobs in the same session reuse more generated code than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults apply only when neither the cluster nor the caller has set a value.
DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
LOCAL_DEFAULTS = {
    # Task overhead is low in local mode, so parallelize small files and shuffles across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
CLUSTER_DEFAULTS = {
    # Use RocksDB because the streaming queries have no watermark and their state can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Retry failed tasks in local mode, as a cluster would.
_LOCAL_TASK_ATTEMPTS = 2


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster the job was submitted to, or locally if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("shiftledger").config(map=SETTINGS)
    defaults = DEFAULTS | CLUSTER_DEFAULTS
    if local_cores:
        builder = builder.master(f"local[{local_cores},{_LOCAL_TASK_ATTEMPTS}]").config(
            map=LOCAL_SETTINGS
        )
        defaults = (
            DEFAULTS
            | LOCAL_DEFAULTS
            | {"spark.sql.shuffle.partitions": str(local_cores)}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
