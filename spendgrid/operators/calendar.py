"""Date bounds of the data and the relative windows derived from them.

Every relative window (last 30 days, last 7 days, spike lookback) counts back
from the newest date in the data, not from the clock, and is clamped to the
first date. The bounds are one small aggregate; they are fetched once as
literals so that later filters prune partitions and files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.schema import BASELINE_DAYS, RUN_RATE_DAYS, SPIKE_LOOKBACK_DAYS, TREND_DAYS
from spendgrid.sources.billing import usable


def date_range(raw: DataFrame) -> DataFrame:
    """One row: first and last billing date and the number of distinct dates.

    Computed from the usable raw rows: choosing one copy per key never adds
    or removes a date, so no deduplication is needed. Empty input gives null
    dates and 0 days.
    """
    day = F.to_date(F.col("date"))
    return raw.where(usable()).agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count_distinct(day).cast("bigint").alias("days"),
    )


# Both ends of every window when there are no usable rows; it selects nothing.
NO_DATA = dt.date(1970, 1, 1)


@dataclass(frozen=True)
class Bounds:
    """First and last date of the data (both None when there is none)."""

    first: dt.date | None
    last: dt.date | None

    @classmethod
    def of(cls, raw: DataFrame) -> "Bounds":
        """Least and greatest date of the usable rows: one scan of the date column, no shuffle."""
        day = F.to_date(F.col("date"))
        row = raw.where(usable()).agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
        return cls(row["first"], row["last"])

    @property
    def empty(self) -> bool:
        return self.last is None

    def recent(self, days: int) -> tuple[dt.date, dt.date]:
        """The last ``days`` days of data, clamped to the first date."""
        if days < 1:
            raise ValueError("days must be at least 1")
        if self.empty:
            return NO_DATA, NO_DATA
        start = max(self.first, self.last - dt.timedelta(days=days - 1))
        return start, self.last

    def trend_window(self, days: int = TREND_DAYS) -> tuple[dt.date, dt.date]:
        return self.recent(days)

    def run_rate_window(self, days: int = RUN_RATE_DAYS) -> tuple[dt.date, dt.date]:
        """Run-rate window: the last ``days`` calendar days, not clamped."""
        if self.empty:
            return NO_DATA, NO_DATA
        return self.last - dt.timedelta(days=days - 1), self.last

    def spike_windows(self, lookback: int = SPIKE_LOOKBACK_DAYS, history: int = BASELINE_DAYS):
        """(window_start, query_start, end) of the spike search."""
        window_start, end = self.recent(lookback)
        if self.empty:
            return NO_DATA, NO_DATA, NO_DATA
        query_start = max(self.first, window_start - dt.timedelta(days=history))
        return window_start, query_start, end


def parse_date(value) -> dt.date:
    """A date from a ``date`` or an ISO ``yyyy-mm-dd`` string; ValueError otherwise."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value))
    except ValueError as exc:
        raise ValueError(f"invalid date {value!r}; use yyyy-mm-dd") from exc


def check_range(start, end) -> tuple[dt.date, dt.date]:
    s, e = parse_date(start), parse_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e
