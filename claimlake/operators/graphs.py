"""Graph algorithms over an edge DataFrame with `source` and `target` columns.

Every step is a join and a partial aggregation, so a node's neighbours are never collected into one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from claimlake.operators import aggregate, union_all
from claimlake.operators.joins import lookup
from claimlake.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5
_MAX_BROADCAST_NODES = 100_000


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    attribute_cols = (
        name for name in edges.columns if name not in ("source", "target")
    )
    both_directions = (
        "array(struct(source, target), struct(target AS source, source AS target))"
    )
    return edges.selectExpr(f"inline({both_directions})", *attribute_cols)


def build_shared_value_edges(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a value to the group's minimum node, avoiding all-pairs edges."""
    groups = aggregate(
        df, value_cols, target=f"min({node_col})", _last=f"max({node_col})"
    )
    shared_values = groups.filter("target != _last").drop("_last")
    return lookup(df, shared_values, *value_cols, how="inner").selectExpr(
        f"{node_col} AS source", "target"
    )


def _min_targets(edges: DataFrame, node_col: str) -> DataFrame:
    return aggregate(edges, [f"source AS {node_col}"], lowest="min(target)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum out-neighbour, if there is one."""
    joined = lookup(edges, _min_targets(edges, "target"), "target")
    return joined.selectExpr("source", "coalesce(lowest, target) AS target")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each source and its other targets to its minimum target."""
    joined = lookup(edges, _min_targets(edges, "source"), "source")
    return joined.selectExpr(
        "if(target = lowest, source, target) AS source", "lowest AS target"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr(
        "posexplode(array(target, source)) AS (outgoing, node)"
    )
    degrees = aggregate(
        endpoints, ["node"], outgoing="sum(outgoing)", degree="count(*)"
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()


def connected_components(
    nodes: DataFrame, edges: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    """Label each node with the minimum node ID in its connected component.

    Edges are oriented from the larger ID to the smaller. Alternating large-star and small-star steps
    (Kiveris et al., 2014) flatten a chain of n nodes in O(log n) iterations and never increase the
    edge count.
    """
    oriented_edges = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS source", "least(source, target) AS target"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    labelled = nodes.join(edges.toDF(node_col, label_col), node_col, "left")
    return labelled.selectExpr(
        node_col, f"coalesce({label_col}, {node_col}) AS {label_col}"
    )


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, max_hops: int
) -> DataFrame:
    """Return the nearest `origin` and its distance in `hops` for each `node` within `max_hops`.

    Ties are broken by the smallest origin ID.
    """
    edges = edges.filter("source IS NOT NULL AND target IS NOT NULL")
    frontiers = [origins.selectExpr("node", "node AS origin")]
    for _ in range(max_hops):
        traversed = lookup(
            edges, frontiers[-1].toDF("source", "origin"), "source", how="inner"
        )
        frontiers.append(aggregate(traversed, ["target AS node"], origin="min(origin)"))
    paths = union_all(
        frontier.selectExpr("*", f"{hops} AS hops")
        for hops, frontier in enumerate(frontiers)
    )
    return aggregate(paths, ["node"], best="min(struct(hops, origin))").selectExpr(
        "node", "best.*"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each `node` with its PageRank `rank` after exactly `iterations`. Edges need a `weight`.

    Teleport and dangling-node mass is redistributed uniformly, which would normally need a global
    sum in every iteration. Because the update is linear, a uniform vector is instead propagated
    without redistribution. The rank is a linear combination of that vector's successive states,
    with coefficients derived from their total mass.
    """
    out_weights = aggregate(edges, ["source"], total="sum(weight)")
    transitions = materialize(
        lookup(edges, out_weights, "source").selectExpr(
            "source", "target", f"{damping}D * weight / total AS share"
        )
    ).filter("source IS NOT NULL AND target IS NOT NULL")

    checkpoints = [
        nodes.selectExpr("node", f"1D / {max(nodes.count(), 1)} AS mass", "0 AS age")
    ]
    for start_step in range(0, iterations, _CHECKPOINT_INTERVAL):
        states = [checkpoints[-1].filter(f"age = {start_step}")]
        for step in range(
            start_step + 1, min(start_step + _CHECKPOINT_INTERVAL, iterations) + 1
        ):
            source_mass = states[-1].selectExpr("node AS source", "mass")
            contributions = lookup(transitions, source_mass, "source", how="inner")
            incoming_mass = aggregate(
                contributions, ["target AS node"], mass="sum(share * mass)"
            )
            states.append(incoming_mass.selectExpr("*", f"{step} AS age"))
        checkpoints.append(materialize(union_all(states[1:])))
    all_states = union_all(checkpoints)

    mass_by_step = dict(aggregate(all_states, ["age"], total="sum(mass)").collect())
    coefficients = [1.0]
    for _ in range(iterations):
        propagated = (
            coef * mass_by_step.get(step, 0.0)
            for step, coef in enumerate(reversed(coefficients), 1)
        )
        coefficients.append(1.0 - sum(propagated))
    weights = ", ".join(f"{coef!r}D" for coef in reversed(coefficients))
    return aggregate(all_states, ["node"], rank=f"sum(mass * array({weights})[age])")


def _tally_votes(vote_edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each node's current `label` and top-voted label (`favourite`). Ties go to the smallest."""
    vote_totals = aggregate(
        lookup(vote_edges, labels, "source", how="inner"),
        ["target", "label"],
        support="sum(votes)",
        is_own="bool_or(source = target)",
    )
    return aggregate(
        vote_totals,
        ["target AS source"],
        favourite="min_by(label, struct(-support, label))",
        label="max_by(label, is_own)",
    )


def _update_votes(
    vote_edges: DataFrame, state: DataFrame, changed_nodes: DataFrame
) -> DataFrame:
    """Return `state` with `favourite` recomputed for nodes that receive votes from `changed_nodes`."""
    changed_edges = lookup(vote_edges, changed_nodes, "source", how="left_semi")
    affected_nodes = materialize(changed_edges.selectExpr("target").distinct())
    recomputed = _tally_votes(
        lookup(vote_edges, affected_nodes, "target", how="left_semi"),
        state.drop("favourite"),
    )
    return lookup(
        state, affected_nodes.toDF("source"), "source", how="left_anti"
    ).unionByName(recomputed)


def propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign a community `label` to each `node` in `edges` using weighted label propagation.

    Edges must be bidirectional and have a `weight`. Each node adopts the label with the most weight
    among its neighbours, including a self-loop weighted like its heaviest edge, until convergence.
    Each iteration skips a quarter of the nodes, chosen by hash, to prevent oscillation. Votes are
    integers so that the result is deterministic.

    Most nodes converge early. Once few labels change, only the affected nodes' votes are recomputed.
    """
    votes = edges.selectExpr("source", "target", "bigint(weight * 1e6) AS votes")
    self_votes = aggregate(votes, ["source", "source AS target"], votes="max(votes)")
    vote_edges = materialize(votes.unionByName(self_votes))
    state = _tally_votes(
        vote_edges,
        vote_edges.filter("source = target").selectExpr("source", "source AS label"),
    )
    for step in count(1):
        state = materialize(state)
        should_update = f"label != favourite AND pmod(xxhash64(source, {step}), 4) != 0"
        num_nodes, num_unconverged, num_changed = state.selectExpr(
            "count(*)", "count_if(label != favourite)", f"count_if({should_update})"
        ).first()
        if not num_unconverged:
            return state.selectExpr("source AS node", "label")
        updated = state.selectExpr(
            "source", "favourite", f"if({should_update}, favourite, label) AS label"
        )
        if num_changed * 20 > num_nodes:
            state = _tally_votes(vote_edges, updated.drop("favourite"))
        elif num_changed:
            changed = state.filter(should_update).selectExpr("source")
            state = _update_votes(
                vote_edges,
                updated,
                (
                    changed.hint("broadcast")
                    if num_changed < _MAX_BROADCAST_NODES
                    else changed
                ),
            )
