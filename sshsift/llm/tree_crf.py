"""A conditional random field over trees, with exact inference by sum-product message passing."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sshsift.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, run_starts
from sshsift.llm.fitting import Objective


@dataclass(frozen=True)
class Forest:
    """Trees stored as per-node arrays. Roots have depth 0, and their parent entries are ignored."""

    parents: np.ndarray
    depths: np.ndarray
    # Feature indices are concatenated in node order. Every node has at least one feature.
    feature_counts: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, trees: Sequence["Forest"]) -> "Forest":
        offsets = lengths_to_offsets([len(tree.parents) for tree in trees])
        return cls(
            np.concatenate(
                [tree.parents + offset for tree, offset in zip(trees, offsets)]
            ),
            np.concatenate([tree.depths for tree in trees]),
            np.concatenate([tree.feature_counts for tree in trees]),
            np.concatenate([tree.features for tree in trees]),
        )

    def pruned(self, mask: np.ndarray) -> "Forest":
        """Return the subforest selected by `mask`, which must include each kept node's parent."""
        new_indices = np.cumsum(mask) - 1
        features = self.features[mask[lengths_to_parent_indices(self.feature_counts)]]
        counts = self.feature_counts[mask]
        return Forest(
            new_indices[self.parents[mask]], self.depths[mask], counts, features
        )

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first. Messages are batched per level."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, run_starts(self.depths[order])[1:])

    def per_node(self, weights: np.ndarray) -> np.ndarray:
        """Sum the rows of `weights` over each node's features."""
        starts = lengths_to_offsets(self.feature_counts)[:-1]
        gathered = (col.take(self.features) for col in weights.T)
        return np.column_stack([np.add.reduceat(col, starts) for col in gathered])

    def per_feature(self, node_values: np.ndarray, feature_count: int) -> np.ndarray:
        """Sum the rows of `node_values` over the nodes that have each feature."""
        repeated = (np.repeat(col, self.feature_counts) for col in node_values.T)
        return np.column_stack(
            [np.bincount(self.features, col, feature_count) for col in repeated]
        )


@dataclass(frozen=True)
class Marginals:
    # Marginal probability per (node, state).
    nodes: np.ndarray
    # Expected edge count per (parent state, child state).
    edges: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeCrf:
    """Tree CRF with log-potentials per (feature, state) and per (parent state, child state)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def at(cls, params: np.ndarray, n_states: int) -> "TreeCrf":
        """Build a model from a flat vector of node weights followed by edge weights."""
        return cls(*np.split(params.reshape(-1, n_states), [-n_states]))

    def marginals(self, forest: Forest) -> Marginals:
        roots, *lower_levels = forest.levels
        potentials = np.exp(self.edge_weights)
        # Upward pass: `log_inside` accumulates the log-evidence of each node's subtree, per state.
        log_inside = forest.per_node(self.node_weights)
        evidence = np.zeros_like(log_inside)
        to_parent = np.zeros_like(log_inside)
        log_partition = 0.0
        for level in reversed(forest.levels):
            log_max = log_inside[level].max(axis=1, keepdims=True)
            evidence[level] = np.exp(log_inside[level] - log_max)
            log_partition += log_max.sum()
            if level is not roots:
                to_parent[level] = evidence[level] @ potentials.T
                np.add.at(log_inside, forest.parents[level], np.log(to_parent[level]))

        # Downward pass: propagate the parent's belief, dividing out the child's upward message.
        totals = evidence[roots].sum(axis=1, keepdims=True)
        beliefs = np.zeros_like(log_inside)
        edge_counts = np.zeros_like(potentials)
        beliefs[roots] = evidence[roots] / totals
        for level in lower_levels:
            from_parent = beliefs[forest.parents[level]] / to_parent[level]
            beliefs[level] = from_parent @ potentials * evidence[level]
            edge_counts += from_parent.T @ evidence[level] * potentials
        return Marginals(
            beliefs, edge_counts, float(log_partition + np.log(totals).sum())
        )


def crf_loss(forest: Forest, labels: np.ndarray, n_states: int) -> Objective:
    """Build an objective returning the negative log-likelihood of the labels and its gradient."""
    true_nodes = np.eye(n_states)[labels]
    children = np.flatnonzero(forest.depths)
    true_edges = true_nodes[forest.parents[children]].T @ true_nodes[children]
    observed_indices = (
        np.repeat(labels, forest.feature_counts) + n_states * forest.features
    )
    observed_indices, observed_counts = np.unique(observed_indices, return_counts=True)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = TreeCrf.at(params, n_states)
        marginals = model.marginals(forest)
        score = (
            params[observed_indices] @ observed_counts
            + (model.edge_weights * true_edges).sum()
        )
        node_grad = forest.per_feature(
            marginals.nodes - true_nodes, len(model.node_weights)
        )
        return marginals.log_partition - score, np.append(
            node_grad, marginals.edges - true_edges
        )

    return loss
