"""Date ranges for a run: a target week and the history window before it."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, when

from offertrail.functions.dates import date_literal

DAYS_PER_WEEK = 7
HISTORY_DAYS = 21

# Values of the week_prints column: the target week, and the three weeks before it.
TARGET_LABEL = "last"
HISTORY_LABEL = "last-3"


def add_days(day: date, days: int) -> date:
    """Add days to a date, clamping to the valid range, since bad clocks can yield extreme dates."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def monday_of(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return add_days(day, -day.weekday())


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def length(self) -> int:
        """The number of days in the period."""
        return max((self.last - self.first).days + 1, 0)

    def days(self) -> list[date]:
        """Return every date in the period in ascending order."""
        return [add_days(self.first, offset) for offset in range(self.length)]

    def with_days_before(self, days: int) -> Period:
        """Return the period extended backwards by ``days``. An empty period stays empty."""
        return replace(self, first=add_days(self.first, -days)) if self.length else self

    def holds(self, date_col: str = "day") -> Column:
        """Return a predicate that checks whether ``date_col`` is within the period."""
        return expr(
            f"{date_col} >= DATE '{self.first}' AND {date_col} <= DATE '{self.last}'"
        )


ALL_TIME = Period(date.min, date.max)
EMPTY_PERIOD = Period(date.max, date.min)

# Upper bound on the number of distinct weeks among valid dates, even with bad source clocks.
WEEKS_IN_CALENDAR = ALL_TIME.length // DAYS_PER_WEEK + 1


@dataclass(frozen=True)
class Calendar:
    """A seven-day target period from ``start``, preceded by ``history_days`` of history.

    ``start`` is None when the logs contain no prints. All periods are then empty, so jobs return
    no rows without special-case handling.
    """

    start: date | None
    history_days: int = HISTORY_DAYS

    def __post_init__(self) -> None:
        if self.history_days < 1:
            raise ValueError(
                f"history_days must be at least 1, not {self.history_days}"
            )

    @classmethod
    def week_of(
        cls, latest_day: date | None, history_days: int = HISTORY_DAYS
    ) -> Calendar:
        """Target the calendar week, Monday to Sunday, that contains ``latest_day``."""
        return cls(latest_day and monday_of(latest_day), history_days)

    @classmethod
    def ending_on(
        cls, latest_day: date | None, history_days: int = HISTORY_DAYS
    ) -> Calendar:
        """Target the seven days ending on ``latest_day``, regardless of its weekday."""
        return cls(latest_day and add_days(latest_day, 1 - DAYS_PER_WEEK), history_days)

    @property
    def target(self) -> Period:
        """The seven-day target period."""
        return self.period(0, DAYS_PER_WEEK - 1)

    @property
    def history(self) -> Period:
        """The fixed lookback window before the target period."""
        return self.period(-self.history_days, -1)

    @property
    def span(self) -> Period:
        """The combined history and target periods."""
        return self.period(-self.history_days, DAYS_PER_WEEK - 1)

    def period(self, first_offset: int, last_offset: int) -> Period:
        """Return the period between two day offsets from ``start``, inclusive."""
        if self.start is None or self.start.toordinal() + last_offset < 1:
            return EMPTY_PERIOD
        return Period(
            add_days(self.start, first_offset), add_days(self.start, last_offset)
        )

    def offset(self, date_col: str = "day") -> Column:
        """Return the days from ``start`` to ``date_col``, negative in the history period."""
        return datediff(date_col, date_literal(self.start))

    def label(self, date_col: str = "day") -> Column:
        """Return the period label for ``date_col``, which must be within the span."""
        return when(self.target.holds(date_col), TARGET_LABEL).otherwise(HISTORY_LABEL)
