"""Configuration for storage tiers, trend horizons and tracked topics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta

from groundswell.timeline import DAY_S, HOUR_S, MINUTE_S, TimeRange, floor_time

# The number of evenly spaced windows on which indicators and forecasts are computed.
SERIES_LENGTH = 60
HISTORY_GRAIN_S = 3 * DAY_S
KPI_RETENTION_S = 7 * DAY_S
# Raw points are rolled up at this interval, with a short grace period so that in-flight writes can finish.
ROLLUP_INTERVAL_S = 4 * MINUTE_S
ROLLUP_GRACE_S = 6
# The earliest UTC time of day at which the continuous worker posts the morning digest.
DIGEST_TIME = time(5, 59)


@dataclass(frozen=True)
class Tier:
    """A time resolution at which points are stored.

    ``grains_s`` lists the successive rollup window sizes from the raw points to this tier, so it is empty for
    the raw tier. A tier without ``retention_s`` retains its rows indefinitely.
    """

    name: str
    grains_s: tuple[int, ...] = ()
    retention_s: int | None = None

    @property
    def is_raw(self) -> bool:
        """Whether the tier stores individual posts rather than windowed aggregates."""
        return not self.grains_s

    @property
    def grain_s(self) -> int:
        """The tier's window size in seconds."""
        return self.grains_s[-1]

    def has_news(self, since: datetime | None, as_of: datetime) -> bool:
        """Return whether a window closed between ``since`` and ``as_of``. Always true for the raw tier."""
        return (
            self.is_raw
            or since is None
            or floor_time(since, self.grain_s) < floor_time(as_of, self.grain_s)
        )

    def expiry(self, as_of: datetime) -> datetime | None:
        """Return the retention cutoff at ``as_of``, or ``None`` if retention is unlimited."""
        return (
            None
            if self.retention_s is None
            else as_of - timedelta(seconds=self.retention_s)
        )

    def retained(self, as_of: datetime) -> TimeRange:
        """Return the time range retained at ``as_of``, including future timestamps."""
        return TimeRange.since(self.expiry(as_of))


@dataclass(frozen=True)
class Horizon:
    """A period over which trends are computed, using the tier of the same name.

    Scores are weighted by ``exp(decay_per_s * age)``. The resampled series uses windows of ``window_s``. A
    publication is eligible if it has more than ``min_count`` tier rows in the lookback period.
    """

    tier: Tier
    lookback_s: int
    decay_per_s: float
    window_s: int
    min_count: int

    def __post_init__(self) -> None:
        if min(self.lookback_s, self.window_s, *self.tier.grains_s) <= 0:
            raise ValueError(
                f"The look-back, window and grain of horizon {self.name} must be positive."
            )
        if self.decay_per_s > 0 or self.min_count < 0:
            raise ValueError(
                f"Horizon {self.name} needs a decay of at most 0 and a minimum count of at least 0."
            )

    @property
    def name(self) -> str:
        """The name shared by the horizon and its tier."""
        return self.tier.name

    def range_at(self, as_of: datetime) -> TimeRange:
        """Return the lookback range for a run at ``as_of``."""
        return TimeRange.last(self.lookback_s, before=as_of)

    def on_raw_points(self) -> Horizon:
        """Return a copy of this horizon that reads raw points instead of its rollup tier."""
        return replace(self, tier=Tier(self.name))


@dataclass(frozen=True)
class Topic:
    """A search term matched against the top entities of publications, with its digest header and footer."""

    name: str
    header: str
    footer: str


def build_horizon_chain(rows: Iterable[Sequence]) -> tuple[Horizon, ...]:
    """Build a chain of horizons in which each tier is rolled up from the previous one.

    Each row is ``(name, grain_s, retention_s, lookback_s, decay_per_s, window_s, min_count)``; grain 0 means raw.
    """
    horizons, grains = [], ()
    for name, grain_s, retention_s, *trend_params in rows:
        if bool(grain_s) != bool(horizons):
            raise ValueError(
                f"Only the first horizon reads raw points, but {name} has a grain of {grain_s} seconds."
            )
        grains += (grain_s,) if grain_s else ()
        horizons.append(Horizon(Tier(name, grains, retention_s), *trend_params))
    return tuple(horizons)


def get_tiers(horizons: Sequence[Horizon]) -> tuple[Tier, ...]:
    """Return the tiers of a horizon chain, finest first, followed by the permanent ``history`` tier."""
    tiers = tuple(horizon.tier for horizon in horizons)
    return (*tiers, Tier("history", (*tiers[-1].grains_s, HISTORY_GRAIN_S)))


# Default horizons: name, grain, retention, lookback, decay per second, series window, minimum count.
HORIZONS = build_horizon_chain(
    [
        ("currently", 0, 7 * HOUR_S, 6 * HOUR_S, -0.00036, 6 * MINUTE_S, 10),
        ("today", 2 * MINUTE_S, 25 * HOUR_S, DAY_S, -0.000025, 24 * MINUTE_S, 30),
        (
            "week",
            20 * MINUTE_S,
            7 * DAY_S + HOUR_S,
            7 * DAY_S,
            -0.00000357142857,
            168 * MINUTE_S,
            30,
        ),
        (
            "month",
            2 * HOUR_S,
            30 * DAY_S + HOUR_S,
            30 * DAY_S,
            -0.000000833333333,
            12 * HOUR_S,
            30,
        ),
        (
            "year",
            DAY_S,
            365 * DAY_S + HOUR_S,
            365 * DAY_S,
            -0.000000833333333,
            146 * HOUR_S,
            30,
        ),
    ]
)
CURRENTLY, TODAY, WEEK, MONTH, YEAR = HORIZONS

# Trend schedule per horizon: (offset of the first run from midnight UTC, interval between runs), in seconds.
TREND_SCHEDULE = {
    "currently": (15, 3 * MINUTE_S),
    "today": (MINUTE_S + 15, 10 * MINUTE_S),
    "week": (25 * MINUTE_S + 15, HOUR_S),
    "month": (5 * MINUTE_S + 15, 3 * HOUR_S),
    "year": (2 * HOUR_S + 4 * MINUTE_S + 15, DAY_S),
}

# The daily digest topic, with the header and footer of its post.
COVID = Topic("COVID-19", "Todays trending COVID-19 papers:", "https://t.example/hot3")
