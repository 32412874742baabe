"""Trailing window counts and gap-based sessionization of events.

An event at time t ends the window [t - width, t]; widths are in microseconds. A sliding frame
would cost O(window size) per row, so counts are computed as cumulative entries minus cumulative
exits, which costs the same for any width. Works on any DataFrame with an `event_time` column.

A non-skewed key is counted in one task, with one shuffle for any number of windows. A hot key is
pre-aggregated per timestamp and then partitioned into time slices, so that a task sees at most
one row per microsecond of a slice, or one row per slice, for that key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
    timestamp_micros,
    when,
)

from sshsift.functions.times import SECOND, floor_div, micros, time_bucket
from sshsift.operators.as_of import span_edges
from sshsift.operators.joins import interval_join, skew_join
from sshsift.operators.ordered import (
    HotGroups,
    find_hot_groups,
    running_sum,
    with_row_number,
    with_running_in_chunks,
)
from sshsift.sources.scratch import materialize

_SLICE_WIDTH = 5 * SECOND


@dataclass(frozen=True)
class Trailing:
    """Specification of a trailing window count: events, or distinct values of a column.

    `weight` names a column with the number of events each row represents (one by default).
    """

    width: int
    distinct: str | None = None
    weight: str | None = None

    def of_events(self) -> "Trailing":
        return Trailing(self.width, weight=self.weight)


def with_trailing_counts(
    events: DataFrame, keys: Sequence[str], count_specs: Mapping[str, Trailing]
) -> DataFrame:
    """Add the named per-key trailing counts to each event. Tied timestamps get equal counts."""
    hot = find_hot_groups(events, keys)
    counts_df = _count_per_key(
        hot.exclude(events).repartition(*keys), keys, count_specs
    )
    if not hot.hashes:
        return counts_df
    hot_counts_df = _count_in_slices(hot.select(events), keys, count_specs)
    return counts_df.unionByName(
        skew_join(hot.select(events), hot_counts_df, [*keys, "event_time"])
    )


def trailing_counts(
    events: DataFrame,
    keys: Sequence[str],
    count_specs: Mapping[str, Trailing],
    hot: HotGroups | None = None,
) -> DataFrame:
    """Return (keys, event_time, counts) for each key and event time; may contain duplicates."""
    hot = hot or find_hot_groups(events, keys)
    counts_df = _count_per_key(
        hot.exclude(events).repartition(*keys), keys, count_specs
    )
    counts_df = counts_df.select(*keys, "event_time", *count_specs)
    if not hot.hashes:
        return counts_df
    return counts_df.unionByName(
        _count_in_slices(hot.select(events), keys, count_specs)
    )


def peak_windows(
    events: DataFrame,
    keys: Sequence[str],
    thresholds: Mapping[Trailing, int],
    hot: HotGroups | None = None,
) -> DataFrame:
    """Return the highest-scoring window per key and count spec, if it meets the threshold.

    The columns are (keys, scoring, window_end, score, event_count), where `scoring` is the index
    into `thresholds`. Ties are broken by highest event count, then by earliest window.
    """
    hot = hot or find_hot_groups(events, keys)
    count_specs, ranking_keys = _peak_ranking_keys(thresholds)
    counts_df = _count_per_key(
        hot.exclude(events).repartition(*keys), keys, count_specs
    )
    peaks = _select_peak_windows(counts_df, keys, ranking_keys)
    if not hot.hashes:
        return peaks
    return peaks.unionByName(
        peak_windows_in_slices(hot.select(events), keys, thresholds)
    )


def peak_windows_in_slices(
    events: DataFrame, keys: Sequence[str], thresholds: Mapping[Trailing, int]
) -> DataFrame:
    """Compute `peak_windows` for keys of any size, without joins or materialization.

    Earlier slices add the same offset to every window in a slice, so each slice's peak can be
    found independently. Only that peak and the slice's net delta are shuffled to the key's task.
    """
    column_names = _count_column_names(thresholds)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("instant")
    key_window = Window.partitionBy(*keys).orderBy("_slice")

    def cumulative_delta(spec: Trailing, window: WindowSpec, frame_end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return coalesce(F.sum(column_names[spec]).over(frame), lit(0))

    local_ranking_keys, global_ranking_keys = {}, {}
    for index, (score_spec, threshold) in enumerate(thresholds.items()):
        name, specs = f"_merit_{index}", (score_spec, score_spec.of_events())
        score, event_count = (
            cumulative_delta(spec, slice_window, Window.currentRow) for spec in specs
        )
        local_ranking_keys[name] = when(
            col("_is_event"), _ranking_key(score, event_count, -col("instant"))
        )
        peak = col(name)
        score_offset, count_offset = (
            cumulative_delta(spec, key_window, -1) for spec in specs
        )
        score = score_offset + peak["score"]
        event_count = count_offset + peak["event_count"]
        global_ranking_keys[name] = when(
            score >= threshold, _ranking_key(score, event_count, peak["earliness"])
        )

    slice_peaks = (
        _changes(events, keys, {name: spec for spec, name in column_names.items()})
        .withColumns(local_ranking_keys)
        .groupBy(*keys, "_slice")
        .agg(
            *(F.sum(name).alias(name) for name in column_names.values()),
            *(F.max(name).alias(name) for name in local_ranking_keys),
        )
        .withColumns(global_ranking_keys)
    )
    return _select_peak_windows(slice_peaks, keys, list(map(col, global_ranking_keys)))


def with_peak_ends(
    events: DataFrame,
    keys: Sequence[str],
    thresholds: Mapping[Trailing, int],
    **aggregates: Column,
) -> DataFrame:
    """Add `peak_ends`, the end times of each key's `peak_windows`. Input must have no hot keys.

    Any additional per-key `aggregates` are computed in the same pass.
    """
    count_specs, ranking_keys = _peak_ranking_keys(thresholds)
    key_window = Window.partitionBy(*keys)
    columns = {
        name: aggregate.over(key_window) for name, aggregate in aggregates.items()
    }
    columns["peak_ends"] = array(
        *(
            _window_end(F.max(ranking_key).over(key_window))
            for ranking_key in ranking_keys
        )
    )
    return (
        _count_per_key(events, keys, count_specs)
        .withColumns(columns)
        .drop(*count_specs)
    )


def peak_window_events(
    events: DataFrame, keys: Sequence[str], width: int, order_by: Sequence[str]
) -> DataFrame:
    """Return events in each key's busiest window, with window_end, window_count, member_number."""
    hot = find_hot_groups(events, keys)
    thresholds = {Trailing(width): 1}
    end = micros("window_end")
    key_window = Window.partitionBy(*keys)
    peak_events = (
        with_peak_ends(hot.exclude(events).repartition(*keys), keys, thresholds)
        .select(*events.columns, col("peak_ends")[0].alias("window_end"))
        .filter(micros().between(end - width, end))
        .withColumn("window_count", count("*").over(key_window))
        .withColumn(
            "member_number",
            row_number().over(key_window.orderBy(*order_by)).cast("long"),
        )
    )
    if not hot.hashes:
        return peak_events
    hot_peaks = materialize(
        peak_windows(hot.select(events), keys, thresholds, hot), "peaks"
    )
    hot_peak_events = events_in_windows(
        hot.select(events), hot_peaks, keys, width
    ).select(*events.columns, "window_end", col("event_count").alias("window_count"))
    return peak_events.unionByName(
        with_row_number(hot_peak_events, keys, order_by, "member_number", hot)
    )


def events_in_windows(
    events: DataFrame, windows: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Join events to the windows that contain them, where each window ends at `window_end`."""
    end = micros("window_end")
    return interval_join(events, windows, keys, end - width, end, width)


def spells(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Merge each key's intervals (first_seen, last_seen) that are at most `max_gap` apart.

    A single event is a zero-length interval. Each metric must aggregate the column of the same
    name and support re-aggregation of partial results, like sum or max.

    Intervals that start in the same `max_gap`-wide bucket always merge, so they are pre-aggregated.
    The window function then sees one row per key and bucket, regardless of skew.
    """
    aggregates = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]
    bucket = time_bucket(max_gap, "first_seen").alias("_bucket")
    key_window = Window.partitionBy(*keys).orderBy("_bucket")
    prev_max_end = F.max(micros("last_seen")).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, bucket)
        .agg(*aggregates)
        .withColumn("_after_gap", micros("first_seen") - prev_max_end > max_gap)
        .withColumn("_spell", count_if("_after_gap").over(key_window))
        .groupBy(*keys, "_spell")
        .agg(*aggregates)
        .drop("_spell")
    )


def _count_column_names(thresholds: Mapping[Trailing, int]) -> dict[Trailing, str]:
    """Assign a column name to each count spec needed to rank windows."""
    required_specs = dict.fromkeys(
        [*thresholds, *(spec.of_events() for spec in thresholds)]
    )
    return {spec: f"_count_{index}" for index, spec in enumerate(required_specs)}


def _peak_ranking_keys(
    thresholds: Mapping[Trailing, int],
) -> tuple[dict[str, Trailing], list[Column]]:
    """Return the required count specs and, per threshold, a ranking key maximized at the peak."""
    column_names = _count_column_names(thresholds)
    ranking_keys = []
    for score_spec, threshold in thresholds.items():
        score = col(column_names[score_spec])
        event_count = col(column_names[score_spec.of_events()])
        ranking_keys.append(
            when(score >= threshold, _ranking_key(score, event_count, -micros()))
        )
    return {name: spec for spec, name in column_names.items()}, ranking_keys


def _ranking_key(score: Column, event_count: Column, negated_end: Column) -> Column:
    return struct(
        score.alias("score"),
        event_count.alias("event_count"),
        negated_end.alias("earliness"),
    )


def _select_peak_windows(
    windows: DataFrame, keys: Sequence[str], ranking_keys: Sequence[Column]
) -> DataFrame:
    return (
        windows.filter(coalesce(*ranking_keys).isNotNull())
        .groupBy(*keys)
        .agg(array(*map(F.max, ranking_keys)).alias("peaks"))
        .select(*keys, posexplode("peaks").alias("scoring", "peak"))
        .filter(col("peak").isNotNull())
        .withColumn("window_end", _window_end(col("peak")))
        .select(*keys, "scoring", "window_end", "peak.score", "peak.event_count")
    )


def _window_end(ranking_key: Column) -> Column:
    return timestamp_micros(-ranking_key["earliness"])


def _count_per_key(
    events: DataFrame, keys: Sequence[str], count_specs: Mapping[str, Trailing]
) -> DataFrame:
    instant = col("_instant")
    boundary_flags = {}
    for name, spec in count_specs.items():
        if spec.distinct is not None:
            # A value enters with its first event after a gap and exits with its last before a gap.
            value_window = Window.partitionBy(*keys, spec.distinct).orderBy(instant)
            boundary_flags[f"_{name}_in"] = (
                instant - lag(instant).over(value_window) > spec.width
            )
            boundary_flags[f"_{name}_out"] = (
                lead(instant).over(value_window) - instant > spec.width
            )
    key_window = Window.partitionBy(*keys).orderBy(instant)

    def cumulative_count(spec: Trailing, flag_col: str, offset: int) -> Column:
        frame = key_window.rangeBetween(Window.unboundedPreceding, offset)
        if flag_col in boundary_flags:
            return count_if(coalesce(flag_col, lit(True))).over(frame)
        if spec.weight:
            return coalesce(F.sum(spec.weight).over(frame), lit(0))
        return count("*").over(frame)

    count_columns = {
        name: cumulative_count(spec, f"_{name}_in", 0)
        - cumulative_count(spec, f"_{name}_out", -spec.width - 1)
        for name, spec in count_specs.items()
    }
    df = events.withColumn("_instant", micros())
    return (
        df.withColumns(boundary_flags)
        .withColumns(count_columns)
        .drop("_instant", *boundary_flags)
    )


def _count_in_slices(
    events: DataFrame, keys: Sequence[str], count_specs: Mapping[str, Trailing]
) -> DataFrame:
    """Compute trailing counts by time slice, returning one row per key and distinct event time."""
    deltas = materialize(_changes(events, keys, count_specs), "hot-steps")
    running_totals = {name: running_sum(col(name)) for name in count_specs}
    return (
        with_running_in_chunks(deltas, keys, "_slice", ["instant"], running_totals)
        .filter("_is_event")
        .select(*keys, timestamp_micros("instant").alias("event_time"), *count_specs)
    )


def _changes(
    events: DataFrame, keys: Sequence[str], count_specs: Mapping[str, Trailing]
) -> DataFrame:
    """Return each count's net delta per key and `instant`, with `_is_event` and `_slice`."""
    event_specs = {
        name: spec for name, spec in count_specs.items() if spec.distinct is None
    }
    # Explode each event into one window entry row, plus one exit row per window width.
    delay = col("_delay")
    delays = lit([0, *sorted({spec.width + 1 for spec in event_specs.values()})])

    def count_delta(spec: Trailing) -> Column:
        weight = col(spec.weight) if spec.weight else lit(1)
        return when(delay == 0, weight).when(delay == spec.width + 1, -weight)

    deltas = events.withColumn("_delay", explode(delays)).select(
        *keys,
        (micros() + delay).alias("instant"),
        (delay == 0).alias("_is_event"),
        *(count_delta(spec).alias(name) for name, spec in event_specs.items()),
    )
    for name in sorted(count_specs.keys() - event_specs.keys()):
        distinct_deltas = _distinct_count_deltas(
            events, keys, count_specs[name]
        ).withColumnRenamed("step", name)
        deltas = deltas.unionByName(distinct_deltas, allowMissingColumns=True)
    net_deltas = (F.sum(name).alias(name) for name in count_specs)
    return (
        deltas.groupBy(*keys, "instant")
        .agg(bool_or("_is_event").alias("_is_event"), *net_deltas)
        .withColumn("_slice", floor_div(col("instant"), _SLICE_WIDTH))
    )


def _distinct_count_deltas(
    events: DataFrame, keys: Sequence[str], spec: Trailing
) -> DataFrame:
    """Emit +1 when a distinct value enters its key's window and -1 when it exits.

    With buckets of width + 1, an event enters in one bucket and exits in the next. Within a
    bucket the value is therefore absent only between the last departure and the first arrival,
    so a single aggregation finds both.
    """
    delta, instant = col("step"), col("instant")
    arrival = col("arrival")
    departure = col("departure")
    return (
        events.select(*keys, spec.distinct, span_edges(micros(), micros() + spec.width))
        .groupBy(*keys, spec.distinct, floor_div(instant, spec.width + 1))
        .agg(
            F.min(when(delta > 0, instant)).alias("arrival"),
            F.max(when(delta < 0, instant)).alias("departure"),
        )
        .filter(arrival.isNull() | departure.isNull() | (departure < arrival))
        .select(*keys, span_edges(arrival, departure - 1))
        .filter(instant.isNotNull())
    )
