"""Build monthly tension indices from a feed of machine-coded news events using Spark."""

from tidegauge.settings import (
    FilterSettings,
    IndexSettings,
    RunWindow,
    Settings,
    Weights,
)

__all__ = ["FilterSettings", "IndexSettings", "RunWindow", "Settings", "Weights"]
