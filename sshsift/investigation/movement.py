"""Lateral movement analysis on the graph of logins between fleet hosts."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, when

from sshsift.detection.matching import suspect_logins
from sshsift.functions.events import is_success
from sshsift.functions.times import (
    HOUR,
    merge_spans,
    micros,
    time_bucket,
    overlaps_spans,
)
from sshsift.operators.joins import rows_with_match, skew_join
from sshsift.operators.ordered import top_n_per_key
from sshsift.operators.spans import Spans
from sshsift.schemas import POSITION_COLUMNS
from sshsift.settings import DEFAULT_SETTINGS, DetectionSettings
from sshsift.sources.scratch import materialize

_LOGIN = (*POSITION_COLUMNS, "event_time", "hostname", "username", "source_ip")
# Number of iterations between materializations, which truncate the growing query plan.
_CHECKPOINT_INTERVAL = 5


def find_reachable_logins(
    events: DataFrame,
    host_assets: DataFrame,
    settings: DetectionSettings = DEFAULT_SETTINGS,
    max_gap: int = HOUR,
) -> DataFrame:
    """Find all successful logins reachable from a critical alert, with their distance in `hops`.

    A login has an edge to each login that comes from its host's IP, targets another host and
    follows within `max_gap`. The breadth-first search never materializes these edges. Candidate
    logins are stored in time order, so each iteration reads only those just after its frontier.
    """
    addresses = _host_addresses(host_assets)

    def prepare_logins(logins: DataFrame) -> DataFrame:
        time_columns = (micros().alias("instant"), time_bucket(max_gap).alias("bucket"))
        return skew_join(
            logins.select(*_LOGIN, *time_columns), addresses, ["hostname"], "left"
        )

    fleet_addresses = addresses.select(col("host_ip").alias("source_ip")).distinct()
    internal_logins = skew_join(
        events.filter(is_success()), fleet_addresses, ["source_ip"], "left_semi"
    )
    sorted_logins = (
        prepare_logins(internal_logins)
        .hint("rebalance", "bucket")
        .sortWithinPartitions("event_time")
    )
    candidates = materialize(sorted_logins, "internal-logins")

    hops = 0
    seeds = prepare_logins(suspect_logins(events, settings)).withColumn(
        "hops", lit(hops)
    )
    frontier, spans = _materialize_frontier(seeds, max_gap)
    visited = frontier
    while spans:
        hops += 1
        in_time_range = overlaps_spans(col("event_time"), spans)
        neighbors = _expand_frontier(
            frontier, candidates.filter(in_time_range), max_gap
        )
        neighbors = neighbors.join(
            visited.filter(in_time_range), list(POSITION_COLUMNS), "left_anti"
        )
        frontier, spans = _materialize_frontier(
            neighbors.withColumn("hops", lit(hops)), max_gap
        )
        visited = visited.unionByName(frontier)
        if hops % _CHECKPOINT_INTERVAL == 0:
            visited = materialize(visited, "reached-logins")
    return visited.select(*_LOGIN, "hops")


def compute_host_pagerank(
    events: DataFrame,
    host_assets: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank over `host_assets`, with an edge wherever one host logged in to another.

    An IP shared by k hosts that logs in to m hosts implies k * m edges. To avoid materializing
    them, scores propagate from hosts to intermediate hub nodes, and from hubs back to hosts:

    - an IP hub links to the hosts that the IP has logged in to;
    - the teleport hub ("pool") links to all hosts, handling random jumps and dangling nodes;
    - a per-host correction hub cancels the self-loop through the host's own IP.

    Multiplying the two edge sets gives a sparse hub-to-hub matrix, and one join per iteration.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    hosts = host_assets.select("hostname", "host_ip")
    hosts_per_ip = (
        _host_addresses(hosts).groupBy("host_ip").agg(count("*").alias("sharers"))
    )
    logins = events.filter(is_success()).select(
        col("source_ip").alias("host_ip"), "hostname"
    )
    routes = skew_join(logins.distinct(), hosts_per_ip, ["host_ip"])
    routes = materialize(skew_join(routes, hosts, ["hostname"], "left_semi"), "routes")
    nodes = materialize(_with_degrees(hosts, routes), "hosts")

    uniform_prob = 1 / max(nodes.count(), 1)
    host_to_hub, hub_to_host = _build_hub_edges(nodes, routes, damping, uniform_prob)
    transitions = skew_join(hub_to_host, host_to_hub, ["hostname"]).groupBy(
        "hub", "next_hub"
    )
    transitions = materialize(
        transitions.agg(F.sum("weight").alias("weight")), "hub-matrix"
    )

    next_hub = col("next_hub").alias("hub")
    weighted_sum = expr("sum(weight * amount) AS amount")
    hub_scores = (
        host_to_hub.withColumn("amount", lit(uniform_prob))
        .groupBy(next_hub)
        .agg(weighted_sum)
    )
    for iteration in range(1, iterations):
        hub_scores = (
            skew_join(transitions, hub_scores, ["hub"])
            .groupBy(next_hub)
            .agg(weighted_sum)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            hub_scores = materialize(hub_scores, "hub-balances")
    scores_by_host = skew_join(hub_to_host, hub_scores, ["hub"]).groupBy("hostname")
    return nodes.join(
        scores_by_host.agg(F.sum("amount").alias("score")), "hostname"
    ).select("hostname", "in_degree", "out_degree", "score")


def _host_addresses(host_assets: DataFrame) -> DataFrame:
    return host_assets.select("hostname", "host_ip").filter(col("host_ip").isNotNull())


def _materialize_frontier(frontier: DataFrame, max_gap: int) -> tuple[DataFrame, Spans]:
    """Materialize a frontier and return it with the time spans to search next.

    The spans cover each frontier bucket and the following one, and are collected in the same pass.
    """
    observation = Observation()
    materialized = materialize(
        frontier.observe(observation, collect_set("bucket").alias("all")), "frontier"
    )
    spans = (
        (bucket * max_gap, (bucket + 2) * max_gap - 1)
        for bucket in observation.get["all"]
    )
    return materialized, merge_spans(spans, gap=1)


def _expand_frontier(frontier: DataFrame, logins: DataFrame, max_gap: int) -> DataFrame:
    """Return the logins reachable from the frontier in one hop.

    With time buckets of width `max_gap`, a frontier login covers the rest of its own bucket and
    the start of the next. Only the earliest login matters for the same bucket, and only the latest
    for the next. Keeping the top two hosts per IP is enough to find an origin other than the
    target host, since a login can target at most one of them.
    """
    origins = (
        frontier.groupBy("host_ip", "hostname", "bucket")
        .agg(expr("array(min(instant), max(instant)) AS extremes"))
        .selectExpr("*", "posexplode(extremes) AS (ahead, origin)")
    )
    coverage_order = expr("if(ahead = 0, origin, -origin)")
    top_origins = top_n_per_key(
        origins, ["host_ip", "bucket", "ahead"], [coverage_order], count=2
    ).selectExpr(
        "host_ip AS source_ip",
        "bucket + ahead AS bucket",
        "hostname AS origin_host",
        "origin",
    )
    is_next_hop = expr(
        f"instant - origin BETWEEN 1 AND {max_gap} AND hostname <> origin_host"
    )
    return rows_with_match(logins, top_origins, ["source_ip", "bucket"], is_next_hop)


def _with_degrees(hosts: DataFrame, routes: DataFrame) -> DataFrame:
    """Add `in_degree`, `out_degree` and `own` (1 if the host has a login from its own IP, else 0)."""
    target_counts = routes.groupBy("host_ip").agg(count("*").alias("targets"))
    origin_counts = routes.groupBy("hostname").agg(F.sum("sharers").alias("origins"))
    self_loops = routes.select("hostname", "host_ip", lit(1).alias("own"))
    return (
        skew_join(hosts, target_counts, ["host_ip"], "left")
        .join(origin_counts, "hostname", "left")
        .join(self_loops, ["hostname", "host_ip"], "left")
        .fillna(0)
        .selectExpr(
            *hosts.columns,
            "own",
            "origins - own AS in_degree",
            "targets - own AS out_degree",
        )
    )


def _build_hub_edges(
    nodes: DataFrame, routes: DataFrame, damping: float, uniform_prob: float
) -> tuple[DataFrame, DataFrame]:
    """Return host-to-hub edges (hostname, next_hub, weight) and hub-to-host edges (hub, hostname)."""
    ip_hub = expr("'at ' || host_ip")
    teleport_hub = lit("pool")
    correction_hub = expr("'own ' || hostname")
    has_out_edges = col("out_degree") > 0
    edge_weight = damping / col("out_degree")
    self_loop_nodes = nodes.filter(has_out_edges & (col("own") > 0))
    host_to_hub = [
        nodes.filter(has_out_edges).select("hostname", ip_hub, edge_weight),
        nodes.select(
            "hostname",
            teleport_hub,
            when(has_out_edges, 1 - damping).otherwise(1.0) * uniform_prob,
        ),
        self_loop_nodes.select("hostname", correction_hub, -edge_weight),
    ]
    hub_to_host = [
        routes.select(ip_hub, "hostname"),
        nodes.select(teleport_hub, "hostname"),
        self_loop_nodes.select(correction_hub, "hostname"),
    ]
    return (
        reduce(DataFrame.union, host_to_hub).toDF("hostname", "next_hub", "weight"),
        reduce(DataFrame.union, hub_to_host).toDF("hub", "hostname"),
    )
