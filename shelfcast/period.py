"""Inclusive date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Default start date for a full fetch and for the mart.
HISTORY_START = date(2021, 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its last day {self.last}"
            )

    def contains(self, day_sql: str) -> str:
        """Build a SQL predicate that checks whether the date expression ``day_sql`` falls within the period."""
        return f"({day_sql} >= {day_literal(self.first)} AND {day_sql} <= {day_literal(self.last)})"

    def cut(self, max_days: int) -> list[Period]:
        """Split the period into consecutive chunks of at most ``max_days`` days."""
        if max_days < 1:
            raise ValueError(f"A part must last at least 1 day, not {max_days}")
        start_dates = (
            self.first + timedelta(offset)
            for offset in range(0, (self.last - self.first).days + 1, max_days)
        )
        return [
            Period(start, min(start + timedelta(max_days - 1), self.last))
            for start in start_dates
        ]

    def days(self) -> str:
        """Build SQL for an array of every date in the period."""
        return f"sequence({day_literal(self.first)}, {day_literal(self.last)})"


def day_literal(day: date) -> str:
    """Format ``day`` as a SQL date literal, which is independent of the JVM's time zone and calendar."""
    return f"DATE '{day.isoformat()}'"
