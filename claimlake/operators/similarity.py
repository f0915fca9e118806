"""Exact similarity joins that find every match without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.operators import aggregate
from claimlake.operators.joins import lookup, many_to_many_join
from claimlake.operators.ordering import top_n_per_group
from claimlake.sources.scratch import materialize

# Possible (length increase, offset of the substring between the edits) pairs after two edits.
_LENGTH_DIFFS_AND_SHIFTS = "array((0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1))"

# More segments generate more signatures, but make each signature more selective.
_SEGMENT_COUNT_EXPR = "int(greatest(2, floor(log10(_crowd)) + 1))"


def _signature(text_col: str, length: str, shift: str) -> str:
    """Build a SQL expression that hashes a string of `length`, excluding segments `_i` and `_j`."""
    start_i, end_i, start_j, end_j = (
        f"int(({segment}) * ({length}) div _segments)"
        for segment in ("_i", "_i + 1", "_j", "_j + 1")
    )
    prefix = f"substr({text_col}, 1, {start_i})"
    middle = f"substr({text_col}, 1 + {end_i} + {shift}, {start_j} - {end_i})"
    suffix = f"substr({text_col}, {end_j} - ({length}), {length} - {end_j})"
    return f"xxhash64({length}, _i, _j, {prefix}, {middle}, {suffix}) AS _rest"


def find_pairs_within_two_edits(
    df: DataFrame, block_col: str, text_col: str, num_segments: int | None = None
) -> DataFrame:
    """Find the distinct pairs of strings in each block with a Levenshtein distance of 1 or 2.

    Returns `block_col`, `text_a`, `text_b` and `distance`. Each string is split into segments. Two
    edits affect at most two segments, so matching strings agree once some pair of segments is
    excluded. Only strings that share such a signature are compared. By default, larger blocks use
    more segments; the segment count affects performance but never the result.
    """
    distinct_texts = df.selectExpr(block_col, text_col).distinct()
    block_sizes = aggregate(distinct_texts, [block_col], _crowd="count(*)").filter(
        "_crowd > 1"
    )
    segment_counts = block_sizes.selectExpr(
        block_col, f"{num_segments or _SEGMENT_COUNT_EXPR} AS _segments"
    )
    # The rows are about to be exploded, so input size is a poor guide to the partition count.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segment_pairs = (
        lookup(distinct_texts, segment_counts, block_col, how="inner")
        .repartition(num_partitions, text_col, block_col)
        .selectExpr(
            "*",
            f"length({text_col}) AS _length",
            "explode(sequence(1, _segments - 1)) AS _j",
        )
        .selectExpr("*", "explode(sequence(0, _j - 1)) AS _i")
    )
    shorter = segment_pairs.selectExpr(
        block_col, f"{text_col} AS text_a", _signature(text_col, "_length", "0")
    )
    longer = (
        segment_pairs.selectExpr(
            "*", f"inline({_LENGTH_DIFFS_AND_SHIFTS}) AS (_growth, _shift)"
        )
        # The substring between adjacent segments is empty, so a single shift is enough.
        .filter("_j > _i + 1 OR _shift = 1").selectExpr(
            block_col,
            f"{text_col} AS text_b",
            _signature(text_col, "_length - _growth", "_shift"),
        )
    )
    return (
        shorter.join(longer.hint("merge"), ["_rest", block_col])
        .filter("length(text_a) < length(text_b) OR text_a < text_b")
        .selectExpr(
            block_col, "text_a", "text_b", "levenshtein(text_a, text_b, 2) AS distance"
        )
        .filter("distance > 0")
        .distinct()
    )


def find_overlapping_sets(
    elements: DataFrame,
    owner_col: str,
    item_col: str,
    min_shared: int,
    hub_threshold: int = 100,
) -> DataFrame:
    """Find the pairs of owners with at least `min_shared` items in common.

    `elements` must be unique on (owner, item). Returns `owner_a`, `owner_b` and `shared`, with
    `owner_a < owner_b`. An item with more than `hub_threshold` owners is a hub: a hot key whose
    self-join output is quadratic. Prefix filtering therefore defers each owner's `min_shared - 1`
    largest hubs. A qualifying pair still joins on its least frequent common item, and only those
    candidate pairs are checked against the deferred hubs. Any remaining hubs are joined in blocks
    distributed across tasks.
    """
    elements = elements.selectExpr(f"{owner_col} AS owner", f"{item_col} AS item")
    hubs = aggregate(elements, ["item"], owners="count(*)").filter(
        f"owners > {hub_threshold}"
    )
    owner_hubs = materialize(lookup(elements, hubs, "item", how="inner"))
    deferred_hubs = top_n_per_group(
        owner_hubs, ["owner"], ["owners DESC", "item"], min_shared - 1, "place"
    )

    remaining = elements.join(deferred_hubs, ["owner", "item"], "left_anti")
    sides = [remaining.selectExpr("item", f"owner AS owner_{side}") for side in "ab"]
    has_hubs = not owner_hubs.isEmpty()
    matches = (
        many_to_many_join(*sides, "item")
        if has_hubs
        else sides[0].join(sides[1], "item")
    )
    pairs = aggregate(
        matches.filter("owner_a < owner_b"), ["owner_a", "owner_b"], shared="count(*)"
    )
    if has_hubs:
        pairs = _add_deferred_hub_counts(pairs, deferred_hubs, owner_hubs, min_shared)
    return pairs.filter(f"shared >= {min_shared}")


def _add_deferred_hub_counts(
    pairs: DataFrame, deferred_hubs: DataFrame, owner_hubs: DataFrame, min_shared: int
) -> DataFrame:
    """Add shared deferred hubs to the counts of the pairs that can still reach `min_shared`."""
    deferred_by_owner = aggregate(deferred_hubs, ["owner"], items="collect_list(item)")
    for side in "ab":
        pairs = lookup(
            pairs,
            deferred_by_owner.toDF(f"owner_{side}", f"aside_{side}"),
            f"owner_{side}",
        )
    deferred_expr = (
        "array_union(coalesce(aside_a, array()), coalesce(aside_b, array()))"
    )
    candidates = pairs.filter(
        f"shared + size({deferred_expr}) >= {min_shared}"
    ).selectExpr(
        "owner_a", "owner_b", "shared", f"explode_outer({deferred_expr}) AS item"
    )
    for side in "ab":
        hub_owners = owner_hubs.selectExpr(
            f"owner AS owner_{side}", "item", f"true AS held_{side}"
        )
        candidates = lookup(candidates, hub_owners, f"owner_{side}", "item")
    total_expr = "max(shared) + count_if(held_a AND held_b)"
    return aggregate(candidates, ["owner_a", "owner_b"], shared=total_expr)
