"""Employee history analytics: assignments, absences, work sessions and cost centres linked by shared staff.

Lines are pre-aggregated per day or time slot, so the calendar bounds the size of each employee's window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.aggregates import total_hours
from shiftledger.functions.dates import (
    MICROS_PER_MINUTE,
    floor_div,
    to_micros,
    year_month,
)
from shiftledger.operators.components import find_component_roots
from shiftledger.operators.intervals import (
    max_preceding_end,
    build_valid_spans,
    assign_run_number,
)
from shiftledger.operators.relational import filter_not_null, null_safe_join
from shiftledger.schemas import (
    BIN,
    EMPLOYEE_DAY_KEY,
    HOURS,
    LINE_END,
    LINE_START,
    TEAM_KEY,
    WORK_DATE,
)
from shiftledger.storage.scratch import materialize

SESSION_GAP_MINUTES = 120
_EMPLOYEE_KEY = ["employee_id"]


def assignment_spells(lines: DataFrame) -> DataFrame:
    """Group each employee's consecutive recorded days with the same cost centre and job title into spells.

    Each day is assigned its most frequent cost centre and job title pair.
    """
    job_counts = (
        filter_not_null(lines, *EMPLOYEE_DAY_KEY, "dept", "job_desc")
        .groupBy(*EMPLOYEE_DAY_KEY, "dept", "job_desc")
        .count()
    )
    most_frequent_job = F.min_by(
        F.struct("dept", "job_desc"), F.struct(F.negate("count"), "dept", "job_desc")
    )
    days = job_counts.groupBy(*EMPLOYEE_DAY_KEY).agg(most_frequent_job.alias("job"))

    employee_window = Window.partitionBy(*_EMPLOYEE_KEY)
    days = days.withColumn(
        "moved",
        ~F.col("job").eqNullSafe(F.lag("job").over(employee_window.orderBy(WORK_DATE))),
    )
    days = days.withColumn(
        "spell_no", assign_run_number(_EMPLOYEE_KEY, WORK_DATE, "moved")
    )
    spells = days.groupBy(*_EMPLOYEE_KEY, "spell_no", "job.dept", "job.job_desc").agg(
        F.min(WORK_DATE).alias("first_date"),
        F.max(WORK_DATE).alias("last_date"),
        F.count("*").alias("day_count"),
    )
    return spells.withColumn(
        "next_date", F.lead("first_date").over(employee_window.orderBy("spell_no"))
    )


def sick_spells(classified: DataFrame) -> DataFrame:
    """Group each employee's consecutive sick days into spells.

    A spell continues across days off and ends at the next recorded day without positive sick hours.
    """
    sick_hours = total_hours(F.when(F.col(BIN) == rules.SICK_LEAVE, F.col(HOURS)))
    days = (
        filter_not_null(classified, *EMPLOYEE_DAY_KEY)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(sick_hours.alias("hours"))
    )
    days = days.withColumns(
        {
            "healthy_days": assign_run_number(
                _EMPLOYEE_KEY, WORK_DATE, F.col("hours") <= 0
            ),
            "next_day": F.lead(WORK_DATE).over(
                Window.partitionBy(*_EMPLOYEE_KEY).orderBy(WORK_DATE)
            ),
        }
    )
    spells = days.filter("hours > 0").groupBy(*_EMPLOYEE_KEY, "healthy_days")
    return spells.agg(
        F.min(WORK_DATE).alias("first_date"),
        F.max(WORK_DATE).alias("last_date"),
        F.count("*").alias("sick_days"),
        total_hours("hours").alias("sick_hours"),
        F.max_by("next_day", WORK_DATE).alias("return_date"),
    ).drop("healthy_days")


def _get_monthly_home_teams(classified: DataFrame) -> DataFrame:
    """Return the ``home`` team per employee and active ``month``: the one with the most lines, ties going to the lowest key."""
    month = F.trunc(WORK_DATE, "month").alias("month")
    line_counts = (
        filter_not_null(classified, *EMPLOYEE_DAY_KEY)
        .groupBy(*_EMPLOYEE_KEY, month, *TEAM_KEY)
        .count()
    )
    sort_key = F.struct(F.negate("count"), F.isnull("station"), *TEAM_KEY)
    return line_counts.groupBy(*_EMPLOYEE_KEY, "month").agg(
        F.min_by(F.struct(*TEAM_KEY), sort_key).alias("home")
    )


def headcount_movements(classified: DataFrame) -> DataFrame:
    """Compute opening and closing headcount, joiners, transfers and leavers per team and month.

    An employee's home team is forward-filled through months without lines. They count as a leaver
    in the month after their last line.
    """
    home_teams = materialize(_get_monthly_home_teams(classified), "homes")
    employee_window = Window.partitionBy(*_EMPLOYEE_KEY).orderBy("month")
    team_periods = home_teams.withColumns(
        {
            "came_from": F.lag("home").over(employee_window),
            "went_to": F.lead("home").over(employee_window),
            "ended": F.coalesce(
                F.lead("month").over(employee_window), F.add_months("month", 1)
            ),
        }
    )
    months = team_periods.withColumn(
        "step", F.explode(F.expr("sequence(0, int(months_between(ended, month)))"))
    )
    months = months.withColumn("now", F.add_months("month", "step"))
    months = months.filter(F.col("now") <= home_teams.agg(F.max("month")).scalar())
    movement_conditions = {
        "opening": "now > month",
        "joiners": "now = month AND came_from IS NULL",
        "transfers_in": "now = month AND came_from != home",
        "transfers_out": "now = ended AND went_to != home",
        "leavers": "now = ended AND went_to IS NULL",
        "closing": "now < ended",
    }
    team_months = months.groupBy(
        year_month("now").alias("year_month"), *[f"home.{name}" for name in TEAM_KEY]
    )
    return team_months.agg(
        *[
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in movement_conditions.items()
        ]
    )


def merge_sessions(
    sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each employee's sessions that overlap or are at most ``gap_minutes`` apart.

    The result does not depend on how lines were grouped into the input sessions, so it can be
    merged again with late-arriving lines.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("line_count").alias("line_count"),
        total_hours("hours").alias("hours"),
    ]
    # Pre-aggregate by time slot: sessions that start within one gap of each other always merge, regardless of end time.
    slot = floor_div(to_micros("session_start"), max(gap_micros, 1)).alias("slot")
    slots = sessions.groupBy(*_EMPLOYEE_KEY, slot).agg(*aggregations)
    idle_micros = to_micros("session_start") - to_micros(
        max_preceding_end(_EMPLOYEE_KEY, "session_start", "session_end")
    )
    numbered = slots.withColumn("rested", idle_micros > gap_micros).withColumn(
        "no", assign_run_number(_EMPLOYEE_KEY, "session_start", "rested")
    )
    return numbered.groupBy(*_EMPLOYEE_KEY, "no").agg(*aggregations).drop("no")


def lines_to_sessions(worked_lines: DataFrame) -> DataFrame:
    """Convert each line with a non-null employee ID and a valid duration into a single-line session."""
    return build_valid_spans(filter_not_null(worked_lines, *_EMPLOYEE_KEY)).selectExpr(
        *_EMPLOYEE_KEY,
        f"{LINE_START} AS session_start",
        f"{LINE_END} AS session_end",
        "1L AS line_count",
        f"CAST(coalesce({HOURS}, 0) AS DECIMAL(28, 6)) AS hours",
    )


def work_sessions(
    worked_lines: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize each employee's worked lines into duty periods, which can span breaks and midnight."""
    return merge_sessions(lines_to_sessions(worked_lines), gap_minutes)


def labor_pools(lines: DataFrame) -> DataFrame:
    """Assign each cost centre to a labour pool: a connected component of cost centres that share staff.

    Each of an employee's cost centres gets an edge to the one with the lowest ID, which yields the same
    components as linking all pairs. The employee is counted only in that cost centre, and so once per pool.
    """
    employee_depts = materialize(
        filter_not_null(lines, "dept").select("employee_id", "dept").distinct(),
        "postings",
    )
    home_depts = (
        filter_not_null(employee_depts, "employee_id")
        .groupBy("employee_id")
        .agg(F.min("dept").alias("home"))
    )
    with_home_dept = null_safe_join(employee_depts, home_depts, _EMPLOYEE_KEY, "left")
    edges = materialize(
        with_home_dept.groupBy("dept", "home").agg(F.count("*").alias("people")), "ties"
    )

    roots = find_component_roots(
        filter_not_null(edges, "home").select("dept", "home")
    ).toDF("dept", "root")
    dept_headcounts = edges.groupBy("dept").agg(
        F.sum(F.expr("if(dept = home, people, 0)")).alias("people")
    )
    dept_pools = dept_headcounts.join(roots, "dept", "left").withColumn(
        "pool_id", F.coalesce("root", "dept")
    )
    pool_totals = dept_pools.groupBy("pool_id").agg(
        F.count("*").alias("pool_depts"), F.sum("people").alias("pool_employees")
    )
    return null_safe_join(dept_pools, pool_totals, ["pool_id"]).select(
        "dept", "pool_id", "pool_depts", "pool_employees"
    )
