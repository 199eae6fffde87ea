"""Run configuration: the run date, the periods derived from it and the labels used in filters."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

# Scenario labels of the timesheet warehouse: hours worked and hours planned.
LOGGED = "Registro Horas"
PLANNED = "Plan"

# Project statuses: running, closed, planned, on hold and proposed.
RUNNING = "En Ejecución"
CLOSED = "Cerrado"
STATUSES = (RUNNING, CLOSED, "Planificado", "Detenido", "Anteproyecto")

# Project kinds that determine a client's type, and the keyword for a prepaid package of hours.
MAINTENANCE_KIND = "mantencion"
PROJECT_KIND = "proyecto"
PACKAGE_WORD = "paquete"


def to_date_key(day: date) -> int:
    """Convert a date to the warehouse's YYYYMMDD integer date key."""
    return day.year * 10000 + day.month * 100 + day.day


def month_serial(day: date) -> int:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return day.year * 12 + day.month - 1


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def of_months(cls, first_month: int, last_month: int) -> Period:
        """Build a period of whole months between two month serials, inclusive."""
        year = last_month // 12
        month = last_month % 12 + 1
        end_date = date(year, month, monthrange(year, month)[1])
        return cls(date(first_month // 12, first_month % 12 + 1, 1), end_date)

    @property
    def first_key(self) -> int:
        return to_date_key(self.first)

    @property
    def last_key(self) -> int:
        return to_date_key(self.last)

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. No job reads the system clock, so runs are reproducible.

    Attributes:
        run_date: The date from which all periods are derived.
        scenario: The scenario label of entries that record hours worked.
        statuses: The project statuses whose hours are included in the registry and snapshots.
        months: The number of complete months in a client's average.
        history_start: The first date of usable history, used by the trend reports.
    """

    run_date: date
    scenario: str = LOGGED
    statuses: tuple[str, ...] = (RUNNING, CLOSED)
    months: int = 3
    history_start: date = date(2025, 1, 1)

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError(f"an average needs at least one month, not {self.months}")

    @property
    def month(self) -> int:
        """The month serial of the run date."""
        return month_serial(self.run_date)

    @property
    def month_key(self) -> str:
        """The month of the run date as YYYYMM."""
        return str(to_date_key(self.run_date) // 100)

    @property
    def current_month(self) -> Period:
        """The full calendar month of the run date, including future days."""
        return Period.of_months(self.month, self.month)

    @property
    def trailing_months(self) -> Period:
        """The complete months over which clients' hours are averaged."""
        return Period.of_months(self.month - self.months, self.month - 1)

    @property
    def both_periods(self) -> Period:
        """The trailing months plus the current month: the full range the two jobs read."""
        return Period.of_months(self.month - self.months, self.month)

    @property
    def complete_history(self) -> Period:
        """The period from `history_start` to the end of the last complete month."""
        return Period(self.history_start, self.trailing_months.last)

    @property
    def yesterday(self) -> date:
        """The last complete day before the run date."""
        return self.run_date - timedelta(days=1)


# Used when the caller passes no settings. Scheduled runs pass their own run date.
DEFAULTS = Settings(run_date=date(2026, 5, 11))
