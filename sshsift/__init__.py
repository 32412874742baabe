"""Fleet-wide SSH authentication analytics on Apache Spark."""

from sshsift.detection.alerts import detect
from sshsift.ingest.logins import classify_lines, parse_events
from sshsift.reporting.run import read_report, run_detection
from sshsift.settings import DetectionSettings
from sshsift.sources.log_files import read_log_lines
from sshsift.sources.scratch import scratch_scope

__version__ = "0.1.0"

__all__ = [
    "DetectionSettings",
    "classify_lines",
    "detect",
    "parse_events",
    "read_log_lines",
    "read_report",
    "run_detection",
    "scratch_scope",
]
