"""Settings shared by the jobs.

Everything that the original forecasting workload hard-codes (history window,
lockdown ranges, the grid-collapse day, split fraction and seed, model search
space) is a field of :class:`ForecastSpec`, so a caller can run the same jobs
for another date or another set of events.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Weather measures in the order the models see them, followed by the calendar,
# holiday and lockdown features.  ``temp2``/``temp3`` are powers of ``temp``.
WEATHER_MEASURES = ("temp", "pressure", "wind_dir", "wind_speed", "humidity")
FEATURES = (
    "temp", "temp2", "temp3", "pressure", "wind_dir", "wind_speed", "humidity",
    "hour", "weekday", "month",
    "holiday", "prev_holiday", "next_holiday", "regime",
)
LABEL = "demand"

# Forecast workbook variable suffix for each weather measure (provider GFS).
FORECAST_VARIABLES = (
    ("temp", "T2m"),
    ("pressure", "SLP"),
    ("wind_dir", "WD10m"),
    ("wind_speed", "WS10m"),
    ("humidity", "RH2m"),
)

# Lockdown weights used in training: inclusive day ranges whose weights add up
# where they overlap.
DEFAULT_REGIMES = (
    (dt.date(2020, 3, 20), dt.date(2020, 5, 5), 1.0),
    (dt.date(2020, 5, 6), dt.date(2020, 5, 25), 0.8),
    (dt.date(2020, 5, 26), dt.date(2020, 11, 1), 0.5),
)

# A grid collapse left this day's demand unrepresentative; training drops it.
DEFAULT_OUTAGE_DAYS = (dt.date(2019, 6, 16),)

# Value that some weather stations report instead of a missing reading.
WEATHER_SENTINEL = 999.9


@dataclass(frozen=True)
class SearchSpace:
    """Boosted-tree settings tried when tuning on the first modelled region.

    Candidates are numbered in nesting order, ``max_depth`` outermost.
    """

    max_depth: tuple = (5, 7)
    subsample: tuple = (0.7, 0.9)
    feature_fraction: tuple = (0.7, 0.9)
    l2_penalty: tuple = (30.0, 50.0)
    l1_penalty: tuple = (0.0, 10.0)
    learning_rate: float = 0.1
    min_split_gain: float = 0.0
    max_trees: int = 300
    patience: int = 10
    folds: int = 2

    def candidates(self) -> list[dict]:
        out = []
        for d in self.max_depth:
            for s in self.subsample:
                for f in self.feature_fraction:
                    for l2 in self.l2_penalty:
                        for l1 in self.l1_penalty:
                            out.append({
                                "candidate": len(out) + 1,
                                "max_depth": int(d),
                                "subsample": float(s),
                                "feature_fraction": float(f),
                                "l2_penalty": float(l2),
                                "l1_penalty": float(l1),
                            })
        return out


@dataclass(frozen=True)
class ForecastSpec:
    """Parameters of the demand history, features, split and models."""

    as_of: dt.date = dt.date(2022, 1, 1)
    lookback_days: int = 1095
    regimes: tuple = DEFAULT_REGIMES
    outage_days: tuple = DEFAULT_OUTAGE_DAYS
    holdout_fraction: float = 0.15
    seed: int = 42
    provider: str = "GFS"
    smoothing_window: int = 11
    smoothing_degree: int = 2
    search: SearchSpace = field(default_factory=SearchSpace)
    final_max_trees: int = 1000
    final_patience: int = 20
    train_before: dt.date | None = None  # models see no later rows; None: all rows

    @property
    def history_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.lookback_days)


DEFAULT_SPEC = ForecastSpec()
