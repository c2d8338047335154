"""Relational DataFrame helpers for report operations that Spark does not provide directly."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.errors import InputError
from shiftledger.storage.scratch import materialize

_STREAM_SALT_BUCKETS = 32


def require_columns(
    available: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise ``InputError`` if required columns are missing, naming the input and each missing column."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise InputError(f"{input_name} lacks the column(s) {', '.join(missing)}")


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing ``columns`` as null string columns."""
    return df.selectExpr(
        "*",
        *[
            f"CAST(NULL AS STRING) AS `{name}`"
            for name in columns
            if name not in df.columns
        ],
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe equi-join. Join keys appear once in the result, under their left-side names.

    ``on`` lists shared column names or maps left names to right names. No join strategy is forced:
    Spark broadcasts a side whose measured size is below the broadcast threshold, and otherwise shuffles
    both sides and splits skewed partitions. This also holds when ``right`` is aggregated by the join
    keys. A plain join would reuse the aggregate's partitioning, which prevents skew splitting, so also
    use this function to join group aggregates back to their source rows.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    right_aliases = {name: f"_right_{name}" for name in key_map}
    right = right.withColumnsRenamed(
        {key_map[name]: alias for name, alias in right_aliases.items()}
    )
    joined = left.join(
        right,
        F.expr(
            " AND ".join(
                f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
            )
        ),
        how,
    )
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    varied: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a batch or streaming DataFrame to a lookup table using :func:`null_safe_join`.

    Spark does not handle join skew in streaming queries, so those joins are salted: the lookup is replicated
    per salt bucket and eagerly materialized, and a hash of the ``varied`` columns assigns each row to a bucket.
    """
    if not df.isStreaming:
        return null_safe_join(df, lookup, on, how)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_STREAM_SALT_BUCKETS - 1)))
    )
    salted_stream = df.withColumn(
        "_salt", F.pmod(F.hash(*varied), F.lit(_STREAM_SALT_BUCKETS))
    )
    salted_lookup = materialize(salted_lookup, "salted-lookup", true_size=True)
    return null_safe_join(
        salted_stream, salted_lookup, {**on, "_salt": "_salt"}, how
    ).drop("_salt")


def full_join_with_coverage(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_only: str,
    right_only: str,
) -> DataFrame:
    """Perform a null-safe full outer join, setting ``coverage`` to ``both`` or the label of the only side present."""
    joined = null_safe_join(
        left.withColumn("_left", F.lit(True)),
        right.withColumn("_right", F.lit(True)),
        on,
        "full",
    )
    coverage = (
        F.when(F.isnull("_right"), left_only)
        .when(F.isnull("_left"), right_only)
        .otherwise("both")
    )
    return joined.withColumn("coverage", coverage).drop("_left", "_right")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, the filter is pushed down to the file scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent Spark from inlining expensive column expressions into downstream filters and join keys.

    A generator blocks pushdown, even when it returns each row unchanged. The columns move to the end of the schema.
    """
    column_list = ", ".join(f"`{name}`" for name in columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def drop_matching_columns(df: DataFrame, pattern: str) -> DataFrame:
    """Drop columns whose names contain a case-insensitive match for the regex ``pattern``."""
    return df.drop(
        *[name for name in df.columns if re.search(pattern, name, re.IGNORECASE)]
    )


def cross_join_dimension(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Cross join with the distinct rows of a small dimension bounded by the calendar or rules, such as months or bins.

    The dimension is sent to the tasks as a single array and exploded within each partition, so ``df`` is not shuffled.
    """
    return df.select(
        "*",
        F.inline(dimension.agg(F.collect_set(F.struct(*dimension.columns))).scalar()),
    )
