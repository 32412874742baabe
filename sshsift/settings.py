"""Thresholds and time windows for the detection rules."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct

_LARGEST_INT = 2**31 - 1


@dataclass(frozen=True)
class DetectionSettings:
    """Rule thresholds and lookback windows. Thresholds and both window bounds are inclusive."""

    brute_force_threshold: int = 5
    brute_force_window_minutes: int = 5
    spray_user_threshold: int = 4
    spray_window_minutes: int = 10
    success_failure_threshold: int = 3
    success_window_minutes: int = 10

    def __post_init__(self) -> None:
        invalid_fields = [name for name, value in asdict(self).items() if value < 1]
        if invalid_fields:
            raise ValueError(f"{', '.join(invalid_fields)} must be at least 1")

    def as_column(self) -> Column:
        """Return the `run_settings` struct that records which settings produced a stored alert."""
        values = {
            name: min(value, _LARGEST_INT) for name, value in asdict(self).items()
        }
        fields = (lit(value).alias(name) for name, value in values.items())
        return struct(*fields).alias("run_settings")


DEFAULT_SETTINGS = DetectionSettings()
SETTING_NAMES = tuple(asdict(DEFAULT_SETTINGS))
