"""Compute subtree totals of a forest by parallel tree contraction (Miller and Reif, 1985).

Propagating totals level by level takes one step per level. Instead, each step merges all leaves
into their parents (rake) and splices alternate nodes out of single-child chains (compress), so both
wide and deep trees shrink geometrically. A raked leaf's total is final. A spliced node stores the
difference between its total and its child's, and is resolved when the steps are undone in reverse.

Child rows are combined only by aggregation, and every join key is unique on both sides, so a node
may have any number of children.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from sshsift.sources.scratch import materialize

_ROOT_RANK = 1 << 62


def subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Return `node` and each weight column summed over the node and its descendants.

    `nodes` must have a unique `node`, `parent` (null for roots), `depth` (0 for roots), `n_children`
    and the integer weight columns. Null weights count as 0. An empty forest returns no rows.
    """
    contraction = Contraction(len(weights))
    steps = contraction.contract(nodes, weights)
    return contraction.expand(steps).toDF("node", *weights)


class Contraction:
    """Rake-and-compress tree contraction that tracks two partial sums per node and weight.

    `own` is the node's weight plus all weight raked into it. `above` is the weight of the nodes
    spliced out between it and its current parent, including all weight raked into those nodes.
    """

    def __init__(self, weights: int):
        self._own = [f"own_{i}" for i in range(weights)]
        self._above = [f"above_{i}" for i in range(weights)]
        # The `above` value of a node's only child.
        self._below = [f"below_{i}" for i in range(weights)]

    def contract(self, nodes: DataFrame, weights: Sequence[str]) -> list[DataFrame]:
        """Contract the forest to its roots, returning its state initially and after each rake."""
        depth = col("depth").cast("long")
        weight_cols = (coalesce(weight, lit(0)).cast("long") for weight in weights)
        forest = nodes.select(
            "node",
            "parent",
            "n_children",
            _rank(depth).alias("rank"),
            _rank(depth - 1).alias("parent_rank"),
            *(weight.alias(name) for weight, name in zip(weight_cols, self._own)),
            *(lit(0).cast("long").alias(above) for above in self._above),
        )
        steps, prev_edge_count = [forest], None
        while prev_edge_count != 0:
            observation = Observation()
            raked = self._rake(forest).observe(
                observation, count("parent").alias("edges")
            )
            steps.append(materialize(raked, "raked-forest"))
            if observation.get["edges"] == prev_edge_count:
                raise ValueError("the nodes are no forest with those depths")
            forest = self._compress(steps[-1])
            prev_edge_count = observation.get["edges"]
        return steps

    def expand(self, steps: list[DataFrame]) -> DataFrame:
        """Undo the steps in reverse, so each spliced node is resolved after its child."""
        first, *middle, last = steps
        sums = [
            expr(f"{own} + {below} AS {own}")
            for own, below in zip(self._own, self._below)
        ]
        restored = struct(col("spliced").alias("node"), *sums)
        output_rows = array(struct("node", *self._own), restored)
        totals = self._leaves(last)
        for forest in reversed(middle):
            deltas = forest.filter("is_spliced").select("child", "node", *sums)
            totals = (
                totals.union(self._leaves(forest))
                .join(deltas.toDF("node", "spliced", *self._below), "node", "left")
                .select(inline(output_rows))
                .filter("node IS NOT NULL")
            )
        return totals.union(self._leaves(first))

    def _leaves(self, forest: DataFrame) -> DataFrame:
        return forest.filter("n_children = 0").select("node", *self._own)

    def _rake(self, forest: DataFrame) -> DataFrame:
        """Merge leaves into their parents and flag the nodes to compress with `is_spliced`.

        Each node emits one row for its parent and, unless it is a leaf, one for itself.
        """
        stack_expr = "stack(2, parent, if(n_children = 0, 'leaf', 'child'), node, 'self') AS (to, kin)"

        def max_for(role: str, column: str) -> str:
            return f"max(if(kin = '{role}', {column}, NULL))"

        child_count = "count_if(kin = 'child')"
        # Splice only nodes that rank below both neighbours, since two of them cannot be adjacent.
        neighbour_rank = (
            f"least({max_for('self', 'parent_rank')}, {max_for('child', 'rank')})"
        )
        aggregates = {
            **{
                name: max_for("self", name)
                for name in ("parent", "rank", "parent_rank", *self._above)
            },
            "child": max_for("child", "node"),
            "n_children": child_count,
            "is_spliced": f"{child_count} = 1 AND {max_for('self', 'rank')} < {neighbour_rank}",
        }
        for own, above, below in zip(self._own, self._above, self._below):
            contribution = (
                f"CASE kin WHEN 'self' THEN {own} WHEN 'leaf' THEN {own} + {above} END"
            )
            aggregates[own] = f"sum({contribution})"
            aggregates[below] = max_for("child", above)
        return (
            forest.selectExpr("*", stack_expr)
            .filter("if(kin = 'self', n_children > 0, to IS NOT NULL)")
            .groupBy("to")
            .agg(*(expr(f"{value} AS {name}") for name, value in aggregates.items()))
            .withColumnRenamed("to", "node")
        )

    def _compress(self, forest: DataFrame) -> DataFrame:
        """Remove each flagged node and reattach its child to its parent."""
        spliced_weights = [
            (col(o) + col(a)).alias(a) for o, a in zip(self._own, self._above)
        ]
        shortcuts = forest.filter("is_spliced").select(
            col("child").alias("node"),
            struct("parent", "parent_rank", *spliced_weights).alias("via"),
        )
        via = col("via")
        updates = {
            name: coalesce(via[name], name) for name in ("parent", "parent_rank")
        }
        updates |= {name: coalesce(via[name] + col(name), name) for name in self._above}
        return (
            forest.filter("NOT is_spliced")
            .join(shortcuts, "node", "left")
            .withColumns(updates)
        )


def _rank(depth: Column) -> Column:
    """Return the lowest set bit of the depth, making alternate nodes in a chain local minima."""
    return when(depth > 0, depth.bitwiseAND(-depth)).otherwise(_ROOT_RANK)
