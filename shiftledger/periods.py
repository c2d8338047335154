"""Date ranges covered by reports and exports."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.schemas import WORK_DATE


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def rolling_months(
        cls, run_date: date, months: int = rules.REPORT_MONTHS
    ) -> Period:
        """Return a period of full calendar months ending with the month of ``run_date``."""
        year, month_index = divmod(run_date.year * 12 + run_date.month - months, 12)
        last_day = calendar.monthrange(run_date.year, run_date.month)[1]
        return cls(date(year, month_index + 1, 1), run_date.replace(day=last_day))

    @classmethod
    def calendar_year(cls, run_date: date) -> Period:
        """Return the calendar year containing ``run_date``."""
        return cls(date(run_date.year, 1, 1), date(run_date.year, 12, 31))

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, date_column: str = WORK_DATE) -> Column:
        """Return a predicate that checks whether a date column is within the period. Supports pushdown to file scans."""
        return F.expr(
            f"{date_column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        )

    def days(self) -> Column:
        """Return an array column of every date in the period."""
        return F.sequence(F.lit(self.first), F.lit(self.last))


def build_work_date_filter(lines: DataFrame) -> Column:
    """Build a predicate that matches exactly the work dates in ``lines`` and lets scans prune whole files.

    The distinct dates are collected eagerly. Their cardinality is bounded by the calendar, and Spark
    looks them up in a hash set.
    """
    work_dates = [
        day
        for (day,) in lines.select(WORK_DATE)
        .distinct()
        .select(F.col(WORK_DATE).cast("string"))
        .collect()
    ]
    date_literals = ", ".join(
        f"DATE '{day}'" for day in sorted(filter(None, work_dates))
    )
    date_filter = (
        F.expr(f"{WORK_DATE} IN ({date_literals})") if date_literals else F.lit(False)
    )
    return date_filter | F.isnull(WORK_DATE) if None in work_dates else date_filter
