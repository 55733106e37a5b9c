"""Timestamp helpers and half-open time ranges. Windows are aligned to the Unix epoch and labelled by their end time."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND_US = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400


def to_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the epoch. Naive datetimes are treated as UTC."""
    return (moment.replace(tzinfo=moment.tzinfo or UTC) - EPOCH) // timedelta(
        microseconds=1
    )


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def floor_time(moment: datetime, width_s: int) -> datetime:
    """Return the start of the ``width_s``-second window that contains ``moment``."""
    micros = to_micros(moment)
    return from_micros(micros - micros % (width_s * SECOND_US))


@dataclass(frozen=True)
class TimeRange:
    """The interval ``[start_us, end_us)``, in microseconds since the epoch. ``None`` leaves that side unbounded."""

    start_us: int | None = None
    end_us: int | None = None

    @classmethod
    def last(cls, seconds: int, before: datetime) -> TimeRange:
        """Return the range of length ``seconds`` that ends at ``before`` (exclusive)."""
        end = to_micros(before)
        return cls(end - seconds * SECOND_US, end)

    @classmethod
    def since(cls, start: datetime | None) -> TimeRange:
        """Return the range from ``start`` (inclusive) with no upper bound."""
        return cls(start_us=None if start is None else to_micros(start))

    @classmethod
    def before(cls, end: datetime) -> TimeRange:
        """Return the range up to ``end`` (exclusive) with no lower bound."""
        return cls(end_us=to_micros(end))

    @classmethod
    def through(cls, last: datetime, after: datetime | None = None) -> TimeRange:
        """Return ``(after, last]``, which covers the end times of the windows that closed between the two."""
        return cls(None if after is None else to_micros(after) + 1, to_micros(last) + 1)

    @classmethod
    def hull(cls, ranges: Iterable[TimeRange]) -> TimeRange:
        """Return the smallest range that covers all of ``ranges``, or an empty range if there are none."""
        ranges = list(ranges)
        starts = [r.start_us for r in ranges]
        ends = [r.end_us for r in ranges]
        return cls(
            None if None in starts else min(starts, default=0),
            None if None in ends else max(ends, default=0),
        )

    @classmethod
    def covering(cls, ranges: Iterable[TimeRange], max_ranges: int) -> list[TimeRange]:
        """Merge bounded, non-overlapping ``ranges`` into at most ``max_ranges`` ranges, splitting at the widest gaps."""
        ranges = sorted(ranges, key=lambda r: r.start_us)
        indices_by_gap = sorted(
            range(1, len(ranges)),
            key=lambda i: ranges[i - 1].end_us - ranges[i].start_us,
        )
        split_indices = [0, *sorted(indices_by_gap[: max_ranges - 1]), len(ranges)]
        return [
            cls.hull(ranges[start:end])
            for start, end in pairwise(split_indices)
            if start < end
        ]

    def __and__(self, other: TimeRange) -> TimeRange:
        starts = [r.start_us for r in (self, other) if r.start_us is not None]
        ends = [r.end_us for r in (self, other) if r.end_us is not None]
        return TimeRange(max(starts, default=None), min(ends, default=None))

    @property
    def is_empty(self) -> bool:
        """Whether the range contains no timestamps."""
        return (
            self.start_us is not None
            and self.end_us is not None
            and self.start_us >= self.end_us
        )

    def overlaps(self, other: TimeRange) -> bool:
        """Return whether the two ranges intersect."""
        return not (self & other).is_empty

    def rounded_up(self, width_s: int) -> TimeRange:
        """Round both bounds up to a multiple of ``width_s`` seconds. The result contains the same window end times."""
        width_us = width_s * SECOND_US
        return TimeRange(
            *(
                None if bound is None else bound + -bound % width_us
                for bound in (self.start_us, self.end_us)
            )
        )

    def before_rollup(self, *grains_s: int) -> TimeRange:
        """Return the range of input timestamps that map into this range when rolled up through ``grains_s``."""
        bounds = (self.start_us, self.end_us)
        for width_us in (grain * SECOND_US for grain in reversed(grains_s)):
            bounds = tuple(
                None if bound is None else (bound - 1) // width_us * width_us
                for bound in bounds
            )
        return TimeRange(*bounds)

    def after_rollup(self, *grains_s: int) -> TimeRange:
        """Return the range of window end times that this range maps to when rolled up through ``grains_s``."""
        start, end = self.start_us, self.end_us
        for width_us in (grain * SECOND_US for grain in grains_s):
            start = None if start is None else (start // width_us + 1) * width_us
            end = None if end is None else ((end - 1) // width_us + 1) * width_us + 1
        return self if self.is_empty else TimeRange(start, end)


ALL_TIME = TimeRange()
