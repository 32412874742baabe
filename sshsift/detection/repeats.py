"""Rule matching for log lines that represent multiple attempts ("message repeated 900 times").

The repeat count comes from the log and can have nine digits, so lines are never exploded. Instead,
`attempts` is used as a row weight in the same windows that count regular events.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sshsift.detection import hot_sources
from sshsift.detection.catalog import RULES, alert_key
from sshsift.functions.events import is_failure
from sshsift.operators.windows import peak_windows
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings


def find_weighted_matches(
    events: DataFrame, settings: DetectionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per alert and log line, with alert_key, rule_id and `matched` attempt count.

    Produces the same alerts as `matching.find_matches` would with one event per attempt. Only the
    first attempt of a repeated success is matched, because it already triggers the alert.
    """
    matches = hot_sources.match(
        events, settings, RULES, weight="attempts", find_peaks=peak_windows
    )
    matched_attempts = when(is_failure(), col("attempts")).otherwise(1)
    return matches.select(
        alert_key().alias("alert_key"),
        "rule_id",
        matched_attempts.alias("matched"),
        *events.columns
    )
