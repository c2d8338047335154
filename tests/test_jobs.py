"""Tests for jobs that persist tables: idempotency, crash recovery and preservation of unaffected data."""

import gzip
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from shiftledger import cli, schemas
from shiftledger.errors import InputError
from shiftledger.plans import corrections, daily_run, incremental, loading
from shiftledger.plans.outputs import overwrite_changed_partitions
from shiftledger.sinks.csv_files import read_csv
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.xlsx import read_sheets
from shiftledger.storage.scratch import (
    materialize,
    get_checkpoint_dir,
    temporary_scratch,
)
from shiftledger.storage.store import TableStore, month_partition
from tests.building import (
    row_multiset,
    make_export_rows,
    line,
    save_files,
    save_inputs,
    table,
)

JANUARY = "2025-01-05"
FEBRUARY = "2025-02-05"
MARCH = "2025-03-05"


class SimulatedCrash(Exception):
    """Raised to simulate a job failing mid-run."""


def crash_before_commit(monkeypatch, job):
    def failing_commit(*_, **__):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableStore, "commit", failing_commit)
        job()


def snapshot_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_store_exposes_only_committed_partitions(spark, tmp_path):
    def make_timecards(*days):
        return table(
            spark, [line("1", day, 8) for day in days], schemas.TIMECARD_HISTORY_SCHEMA
        )

    store = TableStore(spark, str(tmp_path))
    store.commit(
        store.draft(
            "lines", make_timecards(JANUARY, FEBRUARY, None), month_partition()
        ),
        step=1,
    )
    concurrent_store = TableStore(spark, str(tmp_path))
    draft = store.draft(
        "lines", make_timecards(MARCH), month_partition(), replaces=["2025-02"]
    )
    assert TableStore(spark, str(tmp_path)).partitions("lines").keys() == {
        "2025-01",
        "2025-02",
        "undated",
    }

    store.commit(draft)
    reopened = TableStore(spark, str(tmp_path))
    assert row_multiset(reopened.read("lines"), "year_month") == Counter(
        [("2025-01",), ("2025-03",), (None,)]
    )
    assert reopened.notes == {"step": 1}
    with pytest.raises(FileExistsError):
        concurrent_store.commit(step=2)


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, tmp_path):
    def make_timecards(*days):
        return table(
            spark, [line("1", day, 8) for day in days], schemas.TIMECARD_HISTORY_SCHEMA
        )

    def find_parquet_files(folders):
        return Counter(
            path for folder in folders for path in Path(folder).rglob("*.parquet")
        )

    store = TableStore(spark, str(tmp_path))
    store.commit(
        store.draft("lines", make_timecards(JANUARY, FEBRUARY), month_partition()),
        store.draft("all", make_timecards(MARCH)),
    )
    assert store.unused_folders() == []
    store.draft("lines", make_timecards(MARCH), month_partition())
    store.commit(
        store.draft("lines", make_timecards(FEBRUARY), month_partition()),
        store.draft("all", make_timecards(None)),
    )
    active_folders = [
        *store.partitions("lines").values(),
        *store.partitions("all").values(),
    ]
    assert len(store.unused_folders()) == 3
    assert find_parquet_files(store.unused_folders()) + find_parquet_files(
        active_folders
    ) == find_parquet_files([tmp_path])


def test_temporary_scratch_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with temporary_scratch(spark):
        scratch_file = Path(
            materialize(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_refresh_reads_csv_inputs_without_modifying_history(spark, tmp_path):
    header = "Work Summary Work Date,Employee ID,Work Detail Hours\n"
    contents = {
        "timecard_history.csv": ",".join(schemas.TIMECARD_HISTORY_SCHEMA.names)
        + "\n1,2025-01-05,2025-01,NA,NA,NA,NA,7.5\n",
        "timecard_exports/2025/hours_20250107.csv": header
        + "1/5/2025,1,9\n1/5/2025,2,8\n",
        "timecard_exports/2025/hours_20250106.csv": header
        + "1/5/2025,2,1\n1/5/2025,3,2\n",
        "timecard_exports/2025/hours_20250105.csv": header + "1/5/2025,4,3\n",
        "timecard_exports/2024/hours_20240101.csv": "too old,to be opened\n",
        "timecard_exports/2022/hours_20250108.csv": "not,an,export\n",
    }
    inputs = Inputs(spark, save_files(tmp_path / "in", contents))
    mtimes_before = snapshot_mtimes(tmp_path / "in")
    for _ in range(2):
        merged = loading.refresh_timecards(inputs, str(tmp_path / "out"), file_count=2)
    written = read_csv(spark, str(tmp_path / "out/refreshed_timecards"), merged.schema)
    assert row_multiset(written, "employee_id", schemas.HOURS) == Counter(
        [("1", 7.5), ("2", 8), ("3", 2)]
    )
    assert snapshot_mtimes(tmp_path / "in") == mtimes_before


@pytest.mark.parametrize(
    "output, added",
    [
        ("history_archive/run_stamp=20250215", []),
        ("refreshed_timecards", ["source_file"]),
    ],
)
def test_history_copies_are_compressed_and_readable_as_input(
    spark, tmp_path, output, added
):
    lines = [
        line(str(employee_id), JANUARY, 7.5, job='LEAD,\n"É"')
        for employee_id in range(2_000)
    ]
    inputs = Inputs(spark, save_inputs(tmp_path / "in", lines, []))
    loading.archive_history(inputs, str(tmp_path), date(2025, 2, 15))
    loading.refresh_timecards(inputs, str(tmp_path))
    compressed_parts = [
        path.read_bytes() for path in (tmp_path / output).glob("part-*")
    ]
    assert sum(map(len, compressed_parts)) < 10 * len(lines)
    headers = {
        gzip.decompress(content).decode().partition("\n")[0]
        for content in compressed_parts
    }
    assert headers == {",".join(schemas.TIMECARD_HISTORY_SCHEMA.names + added)}
    restored = Inputs(
        spark, str(tmp_path / "in"), {"timecard_history": str(tmp_path / output)}
    )
    assert row_multiset(restored.history) == row_multiset(inputs.history)


def test_rerun_overwrites_only_changed_partitions(spark, tmp_path):
    def overwrite_and_verify(*lines):
        df = table(spark, lines, schemas.TIMECARD_HISTORY_SCHEMA)
        assert row_multiset(
            overwrite_changed_partitions(df, str(tmp_path / "merged"), "year_month")
        ) == row_multiset(df)

    overwrite_and_verify(
        line("1", JANUARY, 8), line("1", FEBRUARY, 8), line("1", None, 8)
    )
    january_mtimes = snapshot_mtimes(tmp_path / "merged/year_month=2025-01")
    overwrite_and_verify(
        line("1", JANUARY, 8),
        *[line("1", FEBRUARY, 8)] * 2,
        line("1", MARCH, 8),
        line("1", None, 7),
    )
    assert (
        january_mtimes
        and snapshot_mtimes(tmp_path / "merged/year_month=2025-01") == january_mtimes
    )
    overwrite_and_verify(line("1", MARCH, 8))


def test_job_raises_when_output_would_overwrite_input(spark, tmp_path):
    data_dir = save_inputs(tmp_path / "refreshed_timecards", [], [])
    with pytest.raises(InputError, match="would replace the input"):
        loading.refresh_timecards(Inputs(spark, data_dir), str(tmp_path))


def test_every_export_line_is_either_accepted_or_quarantined(
    spark, tiny_tables, tmp_path
):
    inputs = Inputs(spark, tiny_tables)
    quarantined = loading.quarantine_exports(inputs, str(tmp_path))
    accepted = spark.read.parquet(str(tmp_path / "checked_exports/status=accepted"))
    assert row_multiset(accepted, "line_id") + row_multiset(
        quarantined, "line_id"
    ) == row_multiset(inputs.exports, "line_id")
    assert (
        Counter()
        < row_multiset(quarantined, "line_id", "file_path", "raw.*")
        < row_multiset(inputs.exports)
    )


def test_corrections_rewrite_only_changed_partitions_and_recover_from_crash(
    spark, tmp_path, monkeypatch
):
    history = [
        line("1", JANUARY, 8),
        line("1", FEBRUARY, 4),
        line("1", FEBRUARY, 4),
        line(None, FEBRUARY, 1),
    ]
    initial_files = {
        "20250207": [
            line("1", JANUARY, 8),
            line("1", FEBRUARY, 3),
            line(None, FEBRUARY, 9),
        ]
    }
    updated_files = initial_files | {
        "20250208": [
            line("1", FEBRUARY, 5),
            line("1", FEBRUARY, 5),
            line("2", MARCH, 6),
        ]
    }

    def run(exports):
        inputs = Inputs(
            spark, save_inputs(tmp_path / "in", history, make_export_rows(exports))
        )
        return corrections.apply_corrections(inputs, str(tmp_path))

    def get_partitions():
        return TableStore(spark, str(tmp_path / corrections.STORE)).partitions(
            corrections.TABLE
        )

    run(initial_files)
    before = get_partitions()
    crash_before_commit(monkeypatch, lambda: run(updated_files))
    assert get_partitions() == before
    assert row_multiset(run(updated_files), "employee_id", schemas.HOURS) == Counter(
        [("1", 8), ("1", 5), ("1", 5), (None, 1), ("2", 6)]
    )
    after = get_partitions()
    assert (
        after["2025-01"] == before["2025-01"] and after["2025-02"] != before["2025-02"]
    )
    run(updated_files)
    assert get_partitions() == after
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "uncorrectable_lines")), schemas.HOURS
    ) == Counter([("9",)])


def test_incremental_actuals_retract_superseded_hours(spark, tmp_path, monkeypatch):
    archive = {}

    def run(**new_exports):
        archive.update(
            {suffix.removeprefix("on_"): lines for suffix, lines in new_exports.items()}
        )
        inputs = Inputs(
            spark,
            save_inputs(
                tmp_path / "in", [line("1", JANUARY, 7.5)], make_export_rows(archive)
            ),
        )
        return set(
            row_multiset(
                incremental.update_actuals(inputs, str(tmp_path)),
                "year_month",
                "actual_hours",
            )
        )

    def open_store():
        return TableStore(spark, str(tmp_path / incremental.STORE_NAME))

    initial_lines = [
        line("1", JANUARY, 99),
        line("2", FEBRUARY, None),
        line("3", FEBRUARY, 0.5),
        line("4", MARCH, 8),
    ]
    assert run(on_20250306=initial_lines) == {
        ("2025-01", 7),
        ("2025-02", None),
        ("2025-03", 8),
    }
    january_partition = open_store().partitions(incremental.CELLS)["2025-01"]

    corrected_lines = [line("2", FEBRUARY, 1.5), line("4", MARCH, 8, job="ANALYST")]
    crash_before_commit(monkeypatch, lambda: run(on_20250307=corrected_lines))
    assert run() == {("2025-01", 7), ("2025-02", 2)}
    partitions = open_store().partitions(incremental.CELLS)
    assert partitions["2025-01"] == january_partition

    assert run(on_20250301=[line("2", FEBRUARY, 50)]) == {
        ("2025-01", 7),
        ("2025-02", 2),
    }
    assert open_store().partitions(incremental.CELLS) == partitions
    version = open_store().version
    run()
    assert (
        open_store().version,
        open_store().read(incremental.APPLIED_FILES).count(),
    ) == (version, 3)


def test_incremental_actuals_read_only_new_csv_files(spark, tmp_path):
    header = "Employee ID,Work Summary Work Date,Work Detail Hours,Hour Type Name,Time Code Name,Dept,Job Desc\n"
    data_dir = save_inputs(tmp_path / "in", [line("1", JANUARY, 1)], [])

    def run(files):
        inputs = Inputs(
            spark,
            data_dir,
            {"timecard_exports": save_files(tmp_path / "archive", files)},
        )
        return row_multiset(
            incremental.update_actuals(inputs, str(tmp_path / "out")), "actual_hours"
        )

    assert run(
        {"a_20250106.csv": header + "2,1/5/2025,2,STD,DUTY,100,RAMP\n"}
    ) == Counter([(3,)])
    assert run({"a_20250106.csv": "no longer,an export\n"}) == Counter([(3,)])


def test_daily_run_resumes_without_completed_stage_inputs_and_rerun_is_noop(
    spark, tiny_tables, tmp_path
):
    run_date = date(2025, 2, 15)
    partial_run = daily_run.run_daily(
        Inputs(spark, tiny_tables), str(tmp_path), run_date, "departures".__eq__
    )
    assert [stage for stage in daily_run.STAGE_MEASURES if stage in partial_run] == [
        "merge",
        "forecast",
        "actuals",
    ]

    missing_paths = dict.fromkeys(
        ["timecard_history", "timecard_exports", "forecasts"], str(tmp_path / "gone")
    )
    completed_run = daily_run.run_daily(
        Inputs(spark, tiny_tables, missing_paths), str(tmp_path), run_date
    )
    assert list(completed_run.notes["finished_by"].values()) == [1, 1, 1, 2, 2]

    mtimes_before = snapshot_mtimes(tmp_path)
    daily_run.run_daily(Inputs(spark, tiny_tables), str(tmp_path), run_date)
    assert snapshot_mtimes(tmp_path) == mtimes_before


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_cli_publishes_daily_report(command, tiny_tables, tmp_path):
    assert (
        command(
            "daily-report",
            "--data",
            tiny_tables,
            "--output",
            tmp_path,
            "--run-date",
            "2025-02-15",
        )
        == 0
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "merged_timecards",
        "daily_report",
        "daily_report_workbooks",
    }
    for path in (tmp_path / "daily_report_workbooks").iterdir():
        _, _, header = next(next(read_sheets(path.read_bytes())))
        assert header[6:8] == ["Actual Hours", "Forecast Hours"]


def test_cli_runs_streams_and_queries(spark, command, tmp_path):
    data_dir = save_inputs(tmp_path / "in", [line("1", JANUARY, 7.5)], [])
    spark.read.parquet(f"{data_dir}/timecard_history.parquet").write.parquet(
        str(tmp_path / "landing")
    )
    input_override = f"timecard_history={tmp_path / 'landing'}"
    assert (
        command(
            "stream",
            "daily-actuals",
            "--data",
            data_dir,
            "--input",
            input_override,
            "--output",
            tmp_path,
        )
        == 0
    )
    assert (
        command(
            "query", "daily_actuals", "--data", data_dir, "--save", tmp_path / "saved"
        )
        == 0
    )
    stream_result = TableStore(spark, str(tmp_path / "live-daily-actuals")).read(
        "current"
    )
    assert (
        row_multiset(stream_result)
        == row_multiset(spark.read.parquet(str(tmp_path / "saved")))
        != Counter()
    )


@pytest.mark.parametrize(
    "name", [name for name, job in cli.JOBS.items() if job.result_table]
)
def test_cli_writes_job_result_table(spark, command, tiny_tables, tmp_path, name):
    cutoff_args = (
        ["--cutoff", "2024-10-01"] if "cutoff" in cli.JOBS[name].options else []
    )
    assert command(name, "--data", tiny_tables, "--output", tmp_path, *cutoff_args) == 0
    assert spark.read.parquet(str(tmp_path / cli.JOBS[name].result_table)).count() > 0


def test_cli_reports_missing_input_without_traceback(command, tmp_path, capsys):
    assert command("refresh", "--data", tmp_path / "none", "--output", tmp_path) == 1
    assert capsys.readouterr().err.startswith("shiftledger: there is no input at")
    assert command("queries") == 0
    assert "daily_report " in capsys.readouterr().out
