"""Build a prefix trie of conversations and measure the savings from deduplicating prefixes.

System prompts, regenerated answers and branches all produce shared prefixes in chat data. Each
distinct prefix of turns is a node, identified by a 128-bit hash derived from a running sum over its
turns. This lets even a single very long conversation be split across tasks, and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from sshsift.llm.id_digests import EMPTY_LIST_DIGEST, id_list_digests
from sshsift.llm.tree_contraction import subtree_totals
from sshsift.operators.joins import lookup_join
from sshsift.operators.ordered import (
    find_hot_groups,
    running_sum,
    with_row_number,
    with_running,
)
from sshsift.sources.scratch import materialize

# Each lane is a running sum of hashes, limited to 32 bits each so the sum cannot overflow.
_HASH_LANE_COLUMNS = [f"lane_{n}" for n in range(4)]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes.

    `endings` maps each conversation to its terminal node as (conv_id, node). `nodes` has:

    - `node` and `parent`: the hashes of the node and its parent (null for the root's parent);
    - `depth`: the number of turns in the prefix, 0 for the root;
    - `n_convs`, `conv_id`: the count and minimum id of the conversations with this prefix;
    - `parent_conv_id` and `n_children`;
    - `n_leaves`: the number of leaves in the node's subtree, which includes the node itself;
    - `saved_tokens`: the UTF-8 bytes saved in that subtree by storing each node's text only once.
    """

    nodes: DataFrame
    endings: DataFrame

    def report(self) -> DataFrame:
        """Return each node with the `id_list_digests` of the conversations that end there."""
        digests = id_list_digests(self.endings.select("node", "conv_id"))
        joined = self.nodes.join(digests.toDF("node", "ends_sha256"), "node", "left")
        return joined.drop("node", "parent").fillna({"ends_sha256": EMPTY_LIST_DIGEST})

    def conversations(self) -> DataFrame:
        """Return one row per conversation, with its `n_turns` and an `is_redundant` flag.

        `first_copy` is the minimum id among conversations with identical turns, and `n_longer` counts
        those that extend them. Dropping all redundant conversations leaves the same set of nodes.
        """
        duplicate_stats = self.endings.groupBy("node").agg(
            F.min("conv_id").alias("first_copy"), count("*").alias("n_copies")
        )
        terminal_nodes = duplicate_stats.join(self.nodes, "node").selectExpr(
            "node",
            "depth AS n_turns",
            "first_copy",
            "n_convs - n_copies AS n_longer",
            "n_copies",
        )
        joined = lookup_join(
            self.endings, materialize(terminal_nodes, "trie-ends"), ["node"], "n_copies"
        )
        is_redundant = (col("conv_id") != col("first_copy")) | (col("n_longer") > 0)
        return joined.drop("node").withColumn("is_redundant", is_redundant)


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from (conv_id, turn, role, text) rows. `conversations` may add ids with no turns.

    Turns are ordered by `turn` (nulls first), with ties broken by role and then text digest.
    Duplicate rows count as separate turns. A null role or text is treated as an empty string, and
    texts are compared in full regardless of length. Rows with a null conv_id are dropped and other
    columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    turns = turns.filter(isnotnull("conv_id"))
    visits = materialize(_map_turns_to_nodes(turns), "trie-visits")
    path_nodes = visits.select("conv_id", "depth", "node")
    if conversations is not None:
        path_nodes = path_nodes.union(
            conversations.select("conv_id", lit(0), _root_hash()).dropna()
        )
    endings = path_nodes.groupBy("conv_id").agg(max_by("node", "depth").alias("node"))
    endings = materialize(endings, "trie-endings")
    root_visits = endings.select("conv_id", lit(0), _root_hash(), lit(None), lit(0))

    nodes = _build_node_table(visits.union(root_visits))
    weights = {
        "n_leaves": (col("n_children") == 0).cast("long"),
        "saved_tokens": (col("n_convs") - 1) * col("size"),
    }
    forest = nodes.withColumns(
        {"node": col("id"), "parent": col("parent_id"), **weights}
    )
    totals = subtree_totals(forest, list(weights)).withColumnRenamed("node", "id")
    columns = (
        "node",
        "parent",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
    )
    return PrefixTrie(nodes.join(totals, "id").select(*columns, *weights), endings)


def _map_turns_to_nodes(turns: DataFrame) -> DataFrame:
    """Map each turn to its trie node, returning (conv_id, depth, node, parent, size)."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digests = turns.select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("size"),
    )
    digests = materialize(digests, "turn-digests")
    partition_keys = ["conv_id"]
    hot_groups = find_hot_groups(digests, partition_keys)
    numbered_turns = with_row_number(
        digests, partition_keys, ["turn", "role", "digest"], "depth", hot_groups
    )
    turn_hashes = {
        lane: shiftrightunsigned(xxhash64(lit(lane), "depth", "role", "digest"), 32)
        for lane in _HASH_LANE_COLUMNS
    }
    running_sums = {
        lane: running_sum(turn_hash) for lane, turn_hash in turn_hashes.items()
    }
    return with_running(
        numbered_turns, partition_keys, ["depth"], running_sums, hot_groups
    ).select(
        "conv_id",
        "depth",
        _node_hash(*_HASH_LANE_COLUMNS).alias("node"),
        _node_hash(
            *(col(lane) - turn_hash for lane, turn_hash in turn_hashes.items())
        ).alias("parent"),
        "size",
    )


def _build_node_table(visits: DataFrame) -> DataFrame:
    """Return one row per node, with a compact numeric `id` and `parent_id`."""
    # The node determines depth, parent and size. Grouping by them keeps this a hash aggregation.
    by_node = visits.groupBy("node", "parent", "depth", "size")
    nodes = by_node.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
    nodes = materialize(
        nodes.withColumn("id", monotonically_increasing_id()), "trie-nodes"
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    parents = child_counts.join(nodes, "node").select(
        "node", "id", "conv_id", "n_children"
    )
    parents = materialize(parents, "trie-parents")

    parent_lookup = parents.toDF("parent", "parent_id", "parent_conv_id", "n_children")
    joined = (
        lookup_join(nodes, parent_lookup, ["parent"], "n_children")
        .unionByName(nodes.filter(isnull("parent")), allowMissingColumns=True)
        .join(parents.select("node", "n_children"), "node", "left")
    )
    return materialize(joined.fillna({"n_children": 0}), "trie-links")


def _node_hash(*lanes: Column | str) -> Column:
    return unhex(md5(concat_ws(" ", *lanes)))


def _root_hash() -> Column:
    return _node_hash(*(lit(0) for _ in _HASH_LANE_COLUMNS))
