"""Configuration for feed filtering, index calculation and the date range of a run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

from tidegauge import vocabulary


@dataclass(frozen=True)
class FilterSettings:
    """Parameters of the four filters that a report must pass to be stored."""

    root_codes: tuple[str, ...] = vocabulary.HOSTILE_CODES
    focal: str = vocabulary.FOCAL_COUNTRY
    counterparts: tuple[str, ...] = vocabulary.COUNTERPARTS
    keywords: tuple[str, ...] = vocabulary.KEYWORDS
    max_lag_days: int = 60


@dataclass(frozen=True)
class Weights:
    """Index weights for the severity rate, the event rate and the inverted Goldstein score."""

    weighted: float = 0.5
    count: float = 0.3
    goldstein: float = 0.2


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for computing the base-100 index from events.

    A month without events has no mean score, so its index value is null. It is labelled
    `null_category`; set that to None to leave such months unlabelled.
    """

    severities: Mapping[str, float] = field(
        default_factory=vocabulary.CODE_SEVERITIES.copy
    )
    default_severity: float = 1.0
    base_year: int = 2019
    weights: Weights = Weights()
    smoothing_rows: int = 3
    cut_quantiles: tuple[float, float, float] = (0.25, 0.75, 0.9)
    null_category: str | None = vocabulary.CATEGORIES[-1]

    def __post_init__(self) -> None:
        if self.smoothing_rows < 1:
            raise ValueError("smoothing_rows must be at least 1")
        boundaries = [0, *self.cut_quantiles, 1]
        if len(self.cut_quantiles) != 3 or boundaries != sorted(boundaries):
            raise ValueError("cut_quantiles must be three ascending values from 0 to 1")


@dataclass(frozen=True)
class Settings:
    """Configuration for an update job, excluding its dates and paths."""

    filters: FilterSettings = field(default_factory=FilterSettings)
    index: IndexSettings = field(default_factory=IndexSettings)

    @classmethod
    def from_dict(cls, config: Mapping[str, Mapping[str, Any]]) -> Settings:
        """Build settings from parsed JSON, using defaults for missing keys."""
        unknown = set(config) - {"filters", "index"}
        if unknown:
            raise ValueError(f"unknown settings sections: {sorted(unknown)}")
        index = _lists_to_tuples(config.get("index", {}))
        index["weights"] = Weights(**index.get("weights", {}))
        filters = _lists_to_tuples(config.get("filters", {}))
        return cls(FilterSettings(**filters), IndexSettings(**index))


def _lists_to_tuples(section: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in section.items()
    }


@dataclass(frozen=True)
class RunWindow:
    """The range of file dates covered by a run on `run_date`.

    Each day's file arrives the next morning, so the window ends the day before the run unless `end`
    is given. A missing file is treated as pending until it is more than `grace_days` old.
    """

    run_date: date
    start: date = date(2019, 1, 1)
    end: date | None = None
    grace_days: int = 3

    @property
    def last_day(self) -> date:
        return self.end or self.run_date - timedelta(days=1)

    @property
    def awaited_from(self) -> date:
        """The earliest file date still within the grace period."""
        return self.run_date - timedelta(days=self.grace_days)


DEFAULT_SETTINGS = Settings()
DEFAULT_FILTERS = DEFAULT_SETTINGS.filters
DEFAULT_INDEX = DEFAULT_SETTINGS.index
