"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shiftledger.storage.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOOM_FILTER_WORDS = 2**19


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files.

    Later stages recover from the materialized table, so a job only needs enough disk for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Flatten an expensive struct into columns, evaluating it once per row. Overwrites columns with the same name."""
    temp_col = get_unique_column_name(df, "record")
    df = df.withColumn(temp_col, F.explode(F.array(struct_expr)))
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def split_by_bloom_filter(
    docs_df: DataFrame, ids_df: DataFrame, key: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` (default ``doc_id``) may be in ``ids_df`` and those whose key is not.

    ``docs_df`` is not shuffled, and a later exact join only has to shuffle the possible matches. The broadcast bitmap
    has at most ``_BLOOM_FILTER_WORDS`` rows regardless of the number of ids; more ids raise the false positive rate.
    """
    key = F.col("doc_id").cast("long") if key is None else key
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    word_col = get_unique_column_name(docs_df, "word")
    bits_col = get_unique_column_name(docs_df, "bits")
    bitmap_df = F.broadcast(
        ids_df.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    might_contain = (
        (word_index == F.col(word_col))
        & (bit_mask.bitwiseAND(F.col(bits_col)) != 0)
        & key.isNotNull()
    )
    return docs_df.join(bitmap_df, might_contain, "left_semi"), docs_df.join(
        bitmap_df, might_contain, "left_anti"
    )
