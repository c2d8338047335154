"""Tests for the generic operators and the snapshot merge against brute-force reference results."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftledger import schemas
from shiftledger.errors import InputError
from shiftledger.operators.components import find_component_roots
from shiftledger.operators.ordering import add_row_numbers
from shiftledger.operators.relational import (
    drop_matching_columns,
    null_safe_join,
    cross_join_dimension,
)
from shiftledger.operators.snapshots import (
    eligible_exports,
    merge_snapshots,
    recent_snapshots,
    without_files,
)
from tests.building import row_multiset, make_export_rows, line, table

# In priority order: file date descending, ties broken by path ascending, undated files last.
EXPORT_SUFFIXES = ["20250108", "20250107", "again_20250107", "20250230", "latest"]
LINES_STRATEGY = st.lists(
    st.builds(
        line,
        st.sampled_from(["1", "2", None]),
        st.sampled_from(["2025-01-05", None]),
        st.integers(1, 2),
    ),
    min_size=1,
    max_size=4,
)
MERGED_COLUMNS = (*schemas.EMPLOYEE_DAY_KEY, schemas.HOURS)


def employee_day_key(row):
    return tuple(row[name] for name in schemas.EMPLOYEE_DAY_KEY)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    LINES_STRATEGY,
    st.fixed_dictionaries(dict.fromkeys(reversed(EXPORT_SUFFIXES), LINES_STRATEGY)),
    st.sampled_from([2, 4, None]),
)
def test_merge_selects_highest_priority_source_per_employee_day(
    spark, history, files, file_count
):
    sources = [history, *(files[suffix] for suffix in EXPORT_SUFFIXES[:file_count])]
    expected = Counter(
        tuple(row[name] for name in MERGED_COLUMNS)
        for rank, source in enumerate(sources)
        for row in source
        if all(
            employee_day_key(row) != employee_day_key(other)
            for higher_priority in sources[:rank]
            for other in higher_priority
        )
    )
    exports = table(spark, make_export_rows(files), schemas.TIMECARD_EXPORTS_SCHEMA)
    assert (
        row_multiset(
            merge_snapshots(
                table(spark, history, schemas.TIMECARD_HISTORY_SCHEMA),
                exports,
                file_count,
            ),
            *MERGED_COLUMNS,
        )
        == expected
    )


def test_merge_is_idempotent(spark):
    history = table(
        spark, [line("1", "2025-01-05", 8)], schemas.TIMECARD_HISTORY_SCHEMA
    )
    files = {
        "20250107": [
            line("1", "2025-01-05", 9),
            line(None, None, 2),
            line(None, None, 2),
        ]
    }
    exports = table(spark, make_export_rows(files), schemas.TIMECARD_EXPORTS_SCHEMA)
    merged = merge_snapshots(history, exports)
    assert merged.count() == 3
    assert row_multiset(merge_snapshots(merged, exports)) == row_multiset(merged)


def test_merge_raises_on_missing_key_column(spark):
    history = table(spark, [], schemas.TIMECARD_HISTORY_SCHEMA)
    exports = table(spark, [], schemas.TIMECARD_EXPORTS_SCHEMA)
    with pytest.raises(InputError, match="history lacks .*employee_id"):
        merge_snapshots(history.drop("employee_id"), exports)
    with pytest.raises(InputError, match="export lacks .*employee_id"):
        merge_snapshots(history, exports.drop("employee_id"))


def test_recent_snapshots_ranks_all_eligible_files_when_below_limit(spark):
    files = dict.fromkeys(
        [*reversed(EXPORT_SUFFIXES), "Fake Data", "x/2022/a_20250109"],
        [line("1", "2025-01-05", 8)],
    )
    ranked = recent_snapshots(
        eligible_exports(
            table(spark, make_export_rows(files), schemas.TIMECARD_EXPORTS_SCHEMA)
        )
    )
    expected = [
        (f"archive/hours_{suffix}.csv", priority)
        for priority, suffix in enumerate(EXPORT_SUFFIXES, 1)
    ]
    assert row_multiset(ranked, "file_path", "priority") == Counter(expected)


def test_without_files_keeps_paths_interleaved_with_excluded_paths(spark):
    exports = table(spark, [["a"], ["b"], ["b"], ["bb"], ["c"]], "file_path string")
    remaining = without_files(
        exports, table(spark, [["a"], ["bb"], ["z"]], "file_path string")
    )
    assert row_multiset(remaining) == {("b",): 2, ("c",): 1}
    assert without_files(exports, exports).isEmpty()


def test_null_safe_join_matches_null_keys_and_fans_out_on_duplicates(spark):
    left = table(spark, [(None, "a"), (1, "b")], "key int, name string")
    right = table(spark, [(None, "x"), (None, "y"), (2, "z")], "code int, label string")
    expected = [(None, "a", "x"), (None, "a", "y"), (1, "b", None), (2, None, "z")]
    assert row_multiset(
        null_safe_join(left, right, {"key": "code"}, "full")
    ) == Counter(expected)


def test_cross_join_keeps_all_values_of_large_dimension(spark):
    assert (
        cross_join_dimension(spark.range(2), spark.range(100_001).toDF("axis")).count()
        == 200_002
    )


def test_drop_matching_columns_is_case_insensitive(spark):
    df = table(
        spark, [], "station string, FT_heads int, dept_note string, department string"
    )
    assert drop_matching_columns(df, "pt|ft").columns == ["station", "department"]


def test_row_numbers_are_consecutive_across_partitions_with_skewed_key(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    rng = random.Random(0)
    rows = [
        (rng.choice([5, 5, 5, None, rng.randrange(9)]), row_id)
        for row_id in rng.sample(range(900), 500)
    ]
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    numbered = add_row_numbers(
        table(spark, rows, "day int, id int"), ["day", "id"], "no"
    )
    assert row_multiset(numbered) == Counter(
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    )


def test_connected_components_of_path_star_and_random_graphs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    path_nodes = rng.sample(range(300), 300)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        (1200, leaf) for leaf in range(1000, 1400)
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        row_multiset(find_component_roots(table(spark, edges, "one long, other long")))
        == expected
    )
