"""Tests for streaming jobs restarted after every batch, with late, duplicate and conflicting rows."""

import re
import uuid
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shiftledger import schemas
from shiftledger.plans import derived, live
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.tables import read_parquet_stream
from shiftledger.storage.scratch import materialize
from shiftledger.storage.store import month_partition
from shiftledger.streaming.exports import stream_merged_timecards
from shiftledger.streaming.live_table import CURRENT_TABLE
from shiftledger.streaming.totals import stream_forecast_overruns
from tests.building import (
    row_multiset,
    make_export_rows,
    line,
    save,
    save_files,
    save_inputs,
    table,
)

JANUARY, FEBRUARY = "2025-01-05", "2025-02-05"


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(spark, save_inputs(tmp_path / "in", [], []))


class LandingZone:
    """A landing directory for Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark, tmp_path, schema):
        self.folder = tmp_path / uuid.uuid4().hex
        self.schema = schema
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), schema)

    def land(self, rows):
        save(self.folder, uuid.uuid4().hex, rows, self.schema)


def run_and_collect(job, *columns):
    for query in job.start(availableNow=True):
        assert query.awaitTermination(120)
    return row_multiset(job.read().selectExpr(*columns))


def uncommit_last_batch(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def captain_record(flight_no, flight_date=date(2025, 1, 5), city="AAA"):
    return {
        "flight_no": flight_no,
        "flight_date": flight_date,
        "departing_city": city,
        "crew_position": "CA",
    }


def test_fractional_hours_accumulate_across_batches_without_rewriting_other_partitions(
    spark, inputs, tmp_path
):
    timecards = LandingZone(spark, tmp_path, schemas.TIMECARD_HISTORY_SCHEMA)
    job = live.daily_actuals(inputs, str(tmp_path / "live"), timecards.stream)
    assert run_and_collect(job, "*") == Counter()
    timecards.land(
        [line("1", JANUARY, 7.5), line("1", FEBRUARY, 8), line("1", None, 2)]
    )
    assert set(run_and_collect(job, "year_month", "actual_hours")) == {
        ("2025-01", 7),
        ("2025-02", 8),
        (None, 2),
    }
    february_partition = job.store().partitions(CURRENT_TABLE)["2025-02"]

    uncommit_last_batch(tmp_path / "live/progress")
    timecards.land([line("1", JANUARY, 7.5), line("1", None, None)])
    assert run_and_collect(job, "year_month", "actual_hours") == Counter(
        [("2025-01", 15), ("2025-02", 8), (None, None)]
    )
    assert job.store().partitions(CURRENT_TABLE)["2025-02"] == february_partition


def test_flight_legs_are_deduplicated_across_restarts(spark, inputs, tmp_path):
    flights = LandingZone(spark, tmp_path, schemas.FLIGHT_HISTORY_SCHEMA)
    job = live.daily_departures(inputs, str(tmp_path / "live"), flights.stream)
    flights.land(
        [captain_record("1"), captain_record(None), captain_record("9", city="ZZZ")]
    )
    assert run_and_collect(job, "dep_flights_per_day") == Counter([(2,)])
    flights.land([captain_record("1"), captain_record(None), captain_record("2")])
    assert run_and_collect(job, "dep_flights_per_day") == Counter([(3,)])


def test_stale_checkpoint_fails_stream_instead_of_skipping_rows(
    spark, inputs, tmp_path
):
    flights = LandingZone(spark, tmp_path, schemas.FLIGHT_HISTORY_SCHEMA)
    job = live.daily_departures(inputs, str(tmp_path / "live"), flights.stream)
    job.store().commit(batch_no=5)
    flights.land([captain_record("1")])
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        run_and_collect(job, "*")


@pytest.mark.parametrize(
    ("start", "feeds"),
    [
        (live.daily_actuals, ["dept"]),
        (live.daily_departures, ["departing_city"]),
        (live.hours_per_departure, ["dept", "departing_city"]),
        (live.forecast_overruns, ["dept"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_shuffles_on_skewed_keys_are_salted(
    spark, tiny_tables, tmp_path, configure, capsys, start, feeds
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    timecards = LandingZone(spark, tmp_path, schemas.TIMECARD_HISTORY_SCHEMA)
    flights = LandingZone(spark, tmp_path, schemas.FLIGHT_HISTORY_SCHEMA)
    streams = {"dept": timecards.stream, "departing_city": flights.stream}
    start(
        Inputs(spark, tiny_tables), str(tmp_path / "live"), *map(streams.get, feeds)
    ).stream.explain()
    shuffles = re.findall("Exchange hashpartitioning.*", capsys.readouterr().out)
    shuffle_keys = [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]
    assert all(
        {skewed_key, "_salt"} in shuffle_keys and {skewed_key} not in shuffle_keys
        for skewed_key in feeds
    )


def test_hours_per_departure_updates_when_flights_arrive_after_timecards(
    spark, inputs, tmp_path
):
    timecards = LandingZone(spark, tmp_path, schemas.TIMECARD_HISTORY_SCHEMA)
    flights = LandingZone(spark, tmp_path, schemas.FLIGHT_HISTORY_SCHEMA)
    job = live.hours_per_departure(
        inputs, str(tmp_path / "live"), timecards.stream, flights.stream
    )
    timecards.land([line("1", JANUARY, 9)])
    assert run_and_collect(
        job, "worked_hours", "departures", "hours_per_departure"
    ) == Counter([(9, 0, None)])
    flights.land([captain_record("1"), captain_record("2")])
    assert run_and_collect(
        job, "worked_hours", "departures", "hours_per_departure"
    ) == Counter([(9, 2, 4.5)])


def test_overrun_alert_is_backdated_by_late_line_and_retracted_by_negative_hours(
    spark, inputs, tmp_path
):
    timecards = LandingZone(spark, tmp_path, schemas.TIMECARD_HISTORY_SCHEMA)
    rates_schema = "station string, department string, year_month string, as_task_bins string, forecast_hours long"
    rates = table(
        spark, [("AAA", "RAMP", "2025-01", "Total Overtime", 1)], rates_schema
    )
    job = stream_forecast_overruns(
        derived.build_classified_lines(inputs, timecards.stream),
        rates,
        str(tmp_path / "live"),
    )
    timecards.land(
        [
            line("1", "2025-01-10", 20, "X15/DUTY"),
            line("1", "2025-01-20", 12, "X20/DUTY"),
        ]
    )
    assert run_and_collect(job, "month_hours", "day(first_over_date)") == Counter(
        [(32, 20)]
    )
    timecards.land([line("1", "2025-01-02", 12, "X15/DUTY")])
    assert run_and_collect(job, "month_hours", "day(first_over_date)") == Counter(
        [(44, 10)]
    )
    timecards.land([line("1", "2025-01-31", -13, "X15/DUTY")])
    assert run_and_collect(job, "*") == Counter()


def test_each_export_line_is_appended_exactly_once(spark, inputs, tmp_path):
    exports = LandingZone(spark, tmp_path, schemas.TIMECARD_EXPORTS_SCHEMA)
    job = live.clean_exports(inputs, str(tmp_path / "live"), exports.stream)
    files = {
        "20250106": [line("1", JANUARY, 1), line(None, JANUARY, 2)],
        "Fake Data": [line("1", None, 3)],
    }
    exports.land(make_export_rows(files))
    run_and_collect(job, "*")
    uncommit_last_batch(tmp_path / "live/progress/accepted")
    exports.land(
        make_export_rows({"20250107": [line("1", JANUARY, 1), line("1", None, 4)]})
    )
    assert run_and_collect(job, "year_month", schemas.HOURS) == {("2025-01", 1): 2}
    assert row_multiset(job.read_quarantine(), schemas.HOURS) == Counter(
        [("2",), ("4",)]
    )


def test_merge_keeps_highest_priority_file_regardless_of_arrival_order(spark, tmp_path):
    exports = LandingZone(spark, tmp_path, schemas.TIMECARD_EXPORTS_SCHEMA)
    history = table(spark, [line("1", JANUARY, 1)], schemas.TIMECARD_HISTORY_SCHEMA)
    job = stream_merged_timecards(exports.stream, history, str(tmp_path / "live"))
    exports.land(
        make_export_rows(
            {
                "20250107": [
                    line("1", JANUARY, 2),
                    line("2", JANUARY, 3),
                    line(None, None, 4),
                ]
            }
        )
    )
    assert run_and_collect(job, schemas.HOURS) == Counter([(1,), (3,), (4,)])

    uncommit_last_batch(tmp_path / "live/progress")
    files = {
        "20250106": [line("2", JANUARY, 5)],
        "20250107": [line("2", JANUARY, 3)],
        "20250108": [line(None, None, 6)],
    }
    exports.land(make_export_rows(files))
    assert run_and_collect(job, schemas.HOURS) == Counter([(1,), (3,), (3,), (6,)])


def test_ingests_raw_exports_from_nested_directories_with_varying_headers(
    spark, tmp_path
):
    input_dir = save_inputs(tmp_path / "in", [line("1", JANUARY, 1)], [])

    def ingest_files(files):
        inputs = Inputs(
            spark, input_dir, {"share_files": save_files(tmp_path / "share", files)}
        )
        return run_and_collect(
            live.export_files(inputs, str(tmp_path / "live")),
            "file_path",
            "record_no",
            schemas.HOURS,
        )

    header = "Employee ID,Work Summary Work Date,Work Detail Hours\n"
    initial_path = "drops/é 100%/_a_20250107.csv"
    files = {
        initial_path: header + "1,1/5/2025,2\n2,1/5/2025,3\n3,1/5/2025,4\n",
        "drops/empty.csv": "",
    }
    assert ingest_files(files) == Counter([(initial_path, 2, 3), (initial_path, 3, 4)])

    uncommit_last_batch(tmp_path / "live/progress")
    latest_path = "drops/new/deep/b_20250108.csv"
    files = {
        latest_path: "work_detail_hours,Gate,EMPLOYEE ID,workSummaryWorkDate\n"
        + "5,x,2,1/5/2025\n" * 2,
        "drops/late_20250106.csv": header + "3,1/5/2025,6\n",
        "drops/EOM Archive/c_20250109.csv": header + "3,1/5/2025,7\n",
    }
    assert ingest_files(files) == Counter(
        [(latest_path, 1, 5), (latest_path, 2, 5), (initial_path, 3, 4)]
    )


def test_late_line_merges_sessions_across_month_boundary(spark, inputs, tmp_path):
    def make_shift(start, end, employee_id="1"):
        return line(employee_id, None, 1, start=f"2025-{start}", end=f"2025-{end}")

    timecards = LandingZone(spark, tmp_path, schemas.TIMECARD_HISTORY_SCHEMA)
    job = live.work_sessions(inputs, str(tmp_path / "live"), timecards.stream)
    timecards.land(
        [
            make_shift("01-31 15:00", "01-31 23:00"),
            make_shift("02-01 04:00", "02-01 08:00"),
        ]
    )
    timecards.land(
        [
            make_shift("01-31 15:00", "01-31 23:00", "2"),
            make_shift("03-01 06:00", "03-01 14:00", "2"),
        ]
    )
    assert run_and_collect(job, "line_count") == {(1,): 4}
    march_partition = job.store().partitions(CURRENT_TABLE)["2025-03"]

    uncommit_last_batch(tmp_path / "live/progress")
    timecards.land(
        [
            make_shift("02-01 01:00", "02-01 02:00"),
            make_shift("02-01 01:01", "02-01 02:00", "2"),
        ]
    )
    assert run_and_collect(
        job, "employee_id", "string(session_end)", "line_count"
    ) == Counter(
        [
            ("1", "2025-02-01 08:00:00", 3),
            ("2", "2025-01-31 23:00:00", 1),
            ("2", "2025-02-01 02:00:00", 1),
            ("2", "2025-03-01 14:00:00", 1),
        ]
    )
    assert job.store().partitions(CURRENT_TABLE)["2025-03"] == march_partition


def test_late_line_upserts_only_affected_total_and_superseded_rows_expire(
    spark, inputs, tmp_path
):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "live" / CURRENT_TABLE).rglob("*.parquet")
        )

    timecards = LandingZone(spark, tmp_path, schemas.TIMECARD_HISTORY_SCHEMA)
    job = live.daily_actuals(inputs, str(tmp_path / "live"), timecards.stream)
    timecards.land([line("1", f"2025-01-{day:02}", 8) for day in range(1, 32)])
    run_and_collect(job, "*")
    timecards.land([line("2", JANUARY, 1)])
    assert (
        run_and_collect(job, "actual_hours") == {(8,): 30, (9,): 1}
        and count_rows_on_disk() == 32
    )

    store, row_counts = job.store(), []
    month_actuals = materialize(job.read(), "month")
    for hours in range(12):
        updates = month_actuals.withColumn("actual_hours", F.lit(hours).cast("long"))
        store.commit(
            store.amend(CURRENT_TABLE, updates, schemas.CELL_KEY, month_partition())
        )
        store.tidy()
        row_counts.append(count_rows_on_disk())
    assert (
        row_multiset(job.read(), "actual_hours") == {(11,): 31}
        and row_counts[-1] < row_counts[6]
    )
