"""Tests for parsing and validating rules files and applying them to jobs."""

from collections import Counter
from datetime import date

import pytest

from shiftledger import schemas
from shiftledger.errors import InputError
from shiftledger.plans import derived
from shiftledger.rules import Rules, TitleRule
from shiftledger.sources.inputs import Inputs
from tests.building import (
    row_multiset,
    make_export_rows,
    line,
    save,
    save_files,
    save_inputs,
)

DAY = "2025-01-05"


def test_rules_file_overrides_only_specified_defaults():
    text = """
        flights_after = 2024-06-30
        job_key_overrides = { K1 = "RAMP" }

        [[timecard_titles]]
        department = "FUEL"
        contains = ["TANK"]
    """
    title_rules = (TitleRule("FUEL", contains=["TANK"]),)
    expected = Rules(
        timecard_titles=title_rules,
        job_key_overrides={"K1": "RAMP"},
        flights_after=date(2024, 6, 30),
    )
    assert Rules.from_toml(text) == expected
    assert Rules.from_toml("") == Rules()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("recent_export = 3", "there is no rule recent_export"),
        ("excluded_exports = '*old*'", "excluded_exports must be of the same kind"),
        ("flights_after = '2024-06-30'", "flights_after must be of the same kind"),
        ("combine_forecasts = 'median'", "'mean' or 'sum'"),
        ("report_months = 0", "at least 1"),
        (
            "timecard_titles = [{ department = 'FUEL', contains = 'TANK' }]",
            "must be given as a list",
        ),
        ("timecard_titles = [{ department = 'FUEL', holds = ['TANK'] }]", "holds"),
        ("recent_exports", "not valid"),
    ],
)
def test_rejects_invalid_rules_file(text, complaint):
    with pytest.raises(InputError, match=complaint):
        Rules.from_toml(text)


def test_explicit_rules_path_must_exist(spark, tmp_path):
    with pytest.raises(InputError, match="no input at .*mine.toml"):
        derived.build_forecast_rates(
            Inputs(spark, str(tmp_path), {"rules": str(tmp_path / "mine.toml")})
        )


def test_rules_in_input_directory_apply_to_actuals(spark, tmp_path):
    exports = {
        "trial_20250109": [line("2", DAY, 100, job="TANKER")],
        "20250108": [
            line("2", DAY, 2, job="TANKER"),
            line("2", DAY, None, job="TANKER"),
        ],
        "20250107": [line("3", DAY, 40, job="TANKER")],
    }
    save_inputs(
        tmp_path,
        [line("1", DAY, 1, job="TANKER"), line("1", DAY, 8)],
        make_export_rows(exports),
    )
    text = """
        timecard_titles = [{ department = "FUEL", contains = ["TANK"] }]
        excluded_exports = ["*trial*"]
        recent_exports = 1
        skip_null_hours = true
    """
    inputs = Inputs(spark, save_files(tmp_path, {"rules.toml": text}))
    actuals_df = derived.build_actuals_with_overtime(
        inputs, derived.merged_timecards(inputs)
    )
    assert row_multiset(actuals_df, "department", "actual_hours") == Counter(
        [("FUEL", 3)]
    )


def test_rules_in_input_directory_apply_to_rates_and_departures(spark, tmp_path):
    flights = [
        {
            "flight_date": date(2025, 1, day),
            "departing_city": "AAA",
            "crew_position": position,
        }
        for day, position in [(4, "PIC"), (5, "PIC"), (6, "CA")]
    ]
    save(tmp_path, "flight_history", flights, schemas.FLIGHT_HISTORY_SCHEMA)
    files = {
        "forecasts/hours.csv": "Station,Department,Category,Jan-25\nAAA,Apron,Base,31\nAAA,Apron,Base,62\n",
        "forecasts/overtime.csv": "Station,Job Desc,Job Key,Jan-25\nAAA,Ramp Agent,K1,31\n",
        "rules.toml": """
            combine_forecasts = "sum"
            forecast_departments = { Apron = "RAMP" }
            forecast_categories = { Base = "Regular Hours" }
            job_key_overrides = { K1 = "FUEL" }
            crew_position = "PIC"
            flights_after = 2025-01-04
        """,
    }
    save_files(tmp_path, files)
    inputs = Inputs(spark, save_inputs(tmp_path, [], []))
    assert row_multiset(
        derived.build_forecast_rates(inputs), "department", "forecast_hours"
    ) == Counter([("RAMP", 3), ("FUEL", 1)])
    assert row_multiset(derived.build_departures(inputs)) == Counter(
        [(date(2025, 1, 5), "AAA", 1)]
    )


def test_merge_preserves_configured_extra_columns(spark, tmp_path):
    files = {
        "timecard_history.csv": "Gate,"
        + ",".join(schemas.TIMECARD_HISTORY_SCHEMA.names)
        + f"\nB4,1,{DAY}\n",
        "timecard_exports/a_20250107.csv": "Employee ID,Work Summary Work Date,Approver,Other\n2,1/5/2025,lead,x\n",
        "rules.toml": 'extra_timecard_columns = ["gate", "approver"]',
    }
    merged_df = derived.merged_timecards(Inputs(spark, save_files(tmp_path, files)))
    assert merged_df.columns == [
        *schemas.TIMECARD_HISTORY_SCHEMA.names,
        "gate",
        "approver",
        "source_file",
    ]
    assert row_multiset(merged_df, "employee_id", "gate", "approver") == Counter(
        [("1", "B4", None), ("2", None, "lead")]
    )
