"""Time spans covered by a DataFrame, used to prune reads of a larger table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sshsift.functions.times import HOUR, merge_spans, micros, time_bucket

# Inclusive (start, end) pairs in microseconds.
Spans = Sequence[tuple[int, int]]


def find_spans_near_rows(
    df: DataFrame, margin: int = 0, ts_col: str = "event_time"
) -> Spans:
    """Return time spans covering the rows, padded by `margin`: at most one per hour with data.

    A late-arriving row adds a separate span instead of extending another across the gap.
    """
    hourly = df.groupBy(time_bucket(HOUR, ts_col)).agg(
        F.min(micros(ts_col)), F.max(micros(ts_col))
    )
    padded_spans = (
        (start - margin, end + margin) for _, start, end in hourly.collect()
    )
    return merge_spans(padded_spans, gap=HOUR)
