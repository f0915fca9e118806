"""Compare generic operators with brute-force results on random data skewed so one key has a third of the rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from claimlake.operators.graphs import (
    add_reverse_edges,
    connected_components,
    find_nearest_origins,
    page_rank,
    propagate_labels,
)
from claimlake.operators.joins import as_of_join
from claimlake.operators.ordering import (
    with_global_row_number,
    with_adjacent_rows,
    with_exclusive_running_sum,
)
from claimlake.operators.quantiles import exact_quantiles
from claimlake.operators.sampling import stratified_sample
from claimlake.operators.similarity import (
    find_overlapping_sets,
    find_pairs_within_two_edits,
)
from tests.results import collect_as_dict, sort_rows, rows, rows_shuffled, settings


@pytest.fixture
def pick():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    def create_df(records, *columns):
        return spark.createDataFrame(
            pa.table(list(zip(*records, strict=True)), names=columns)
        )

    return create_df


def skewed_key(rng):
    return "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(40)}"


def test_global_row_number_follows_sort_order(spark, frame, pick):
    records = [(skewed_key(pick), row_id) for row_id in range(500)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = with_global_row_number(
            frame(records, "key", "id"), ["key", "-id"], "rank"
        )
    expected = sorted(records, key=lambda row: (row[0], -row[1]))
    assert rows(ranked, "rank", "key", "id") == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("slice_by", ["time div 25", None])
def test_adjacent_rows_span_partition_boundaries(spark, frame, pick, slice_by):
    records = [(skewed_key(pick), time) for time in range(400)]
    groups = defaultdict(list)
    for key, time in records:
        groups[key].append(time)
    expected = [
        (key, *row)
        for key, times in groups.items()
        for row in zip(
            times,
            range(1, len(times) + 1),
            [None, *times[:-1]],
            [*times[1:], None],
            strict=True,
        )
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_adjacent_rows(
            frame(records, "key", "time"), ["key"], ["time"], slice_by
        )
    assert rows(
        actual, "key", "time", "position", "previous.time", "following.time"
    ) == sort_rows(expected)


def test_as_of_join_returns_latest_value_on_or_before_date(frame, pick):
    def random_date():
        return date(2024, 1, 1) + timedelta(pick.randrange(30))

    changes = {
        (skewed_key(pick), random_date()): pick.choice([None, "a", "b"])
        for _ in range(100)
    }
    queries = [(skewed_key(pick), random_date()) for _ in range(300)] + [("hot", None)]

    def get_plan_as_of(key, day):
        prior_changes = [
            change
            for change in changes
            if change[0] == key and day and change[1] <= day
        ]
        return changes[max(prior_changes)] if prior_changes else None

    timeline = frame(
        [(*change, plan) for change, plan in changes.items()], "key", "day", "plan"
    )
    actual = as_of_join(frame(queries, "key", "day"), timeline, "key", "day")
    assert rows(actual) == sort_rows(
        (*query, get_plan_as_of(*query)) for query in set(queries)
    )


def test_exact_quantiles(frame, pick):
    def random_value():
        return pick.choice(
            [0, -pick.randrange(50), 10**6 + pick.randrange(50), pick.randrange(10**15)]
        )

    records = [(skewed_key(pick), random_value()) for _ in range(600)] + [("alone", 1)]
    groups = defaultdict(list)
    for key, value in sorted(records):
        groups[key].append(value)
    quantiles = {"low": Fraction(1, 4), "high": Fraction(7, 10), "top": Fraction(1)}
    assert rows(
        exact_quantiles(frame(records, "key", "value"), "key", "value", **quantiles)
    ) == [
        (
            key,
            len(values),
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for key, values in groups.items()
    ]


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    population = spark.range(60_000).selectExpr("id % 3 = 0 AS stratum", "id")

    def draw_sample(df, seed):
        return rows(
            stratified_sample(df, ["stratum"], "id", "stratum_size div 20", seed),
            "stratum",
            "id",
        )

    sample = draw_sample(population, 1)
    assert Counter(stratum for stratum, _ in set(sample)) == {True: 1000, False: 2000}
    assert all(
        abs(count - 300) < 70
        for count in Counter(row_id // 6000 for _, row_id in sample).values()
    )
    assert (
        draw_sample(population.repartition(7), 1)
        == sample
        != draw_sample(population, 2)
    )


@pytest.mark.parametrize("segments", [None, 2, 3, 5, 12])
def test_finds_all_pairs_within_two_edits(frame, pick, segments):
    def apply_random_edits(text):
        for _ in range(pick.randrange(4)):
            pos = pick.randrange(len(text) + 1)
            text = (
                text[:pos]
                + pick.choice(["", "a", "b", "c"])
                + text[pos + pick.randrange(2) :]
            )
        return text

    def to_multibyte(text):
        return text.replace("b", "é").replace("c", "𝒳")

    base_texts = [
        "".join(pick.choices("abc ", k=length)) for length in (1, 3, 8, 17, 60)
    ]
    texts = [
        (pick.randrange(2), apply_random_edits(base_text))
        for base_text in base_texts
        for _ in range(80)
    ]
    pairs = duckdb.from_arrow(
        pa.table(list(zip(*texts, strict=True)), names=["block", "text"])
    ).query(
        "texts",
        """SELECT DISTINCT block, a.text, b.text, levenshtein(a.text, b.text) AS distance
           FROM texts a JOIN texts b USING (block) WHERE a.text < b.text AND distance <= 2""",
    )
    expected = [
        (block, to_multibyte(a), to_multibyte(b), distance)
        for block, a, b, distance in pairs.fetchall()
    ]
    multibyte_df = frame(
        [(block, to_multibyte(text)) for block, text in texts], "block", "text"
    )
    actual = find_pairs_within_two_edits(multibyte_df, "block", "text", segments)
    ordered_pair_exprs = ("least(text_a, text_b)", "greatest(text_a, text_b)")
    assert rows(actual, "block", *ordered_pair_exprs, "distance") == sort_rows(expected)


@pytest.mark.parametrize(
    ("min_shared", "hub_owners"), [(3, 1000), (3, 10), (3, 0), (2, 10), (1, 10)]
)
def test_finds_all_overlaps_regardless_of_hub_threshold(
    frame, pick, min_shared, hub_owners
):
    item_sets = {
        owner: {
            *pick.sample(range(4), pick.randrange(5)),
            *pick.sample(range(4, 60), pick.randrange(9)),
        }
        for owner in range(60)
    }
    overlaps = [
        (a, b, len(item_sets[a] & item_sets[b])) for a, b in combinations(item_sets, 2)
    ]
    owner_items = frame(
        [(owner, item) for owner, items in item_sets.items() for item in items],
        "who",
        "what",
    )
    actual = find_overlapping_sets(owner_items, "who", "what", min_shared, hub_owners)
    assert rows(actual) == [overlap for overlap in overlaps if overlap[2] >= min_shared]


def test_connected_components_handles_long_chains_and_stars(spark, frame, pick):
    shuffled = pick.sample(range(100, 200), 100)
    edges = [(node, node + 1) for node in range(99)] + list(zip(shuffled, shuffled[1:]))
    edges += [(299, node) for node in range(200, 300)] * 2
    labels = connected_components(
        spark.range(302), frame(edges, "source", "target"), "id", "label"
    )
    assert collect_as_dict(labels, "id", "label") == {
        node: node // 100 * 100 for node in range(301)
    } | {301: 301}


def test_nearest_origin_breaks_distance_ties_by_smallest_id(frame):
    node_pairs = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("x", "y"),
        ("y", "z"),
        ("z", "far"),
    ]
    edges = add_reverse_edges(frame(node_pairs, "source", "target"))
    actual = find_nearest_origins(
        edges, frame([("a",), ("b",), ("alone",)], "node"), max_hops=2
    )
    origins = [(node, 0, node) for node in ("a", "alone", "b")]
    assert rows(actual) == [*origins, ("x", 1, "a"), ("y", 1, "b"), ("z", 2, "b")]


def test_page_rank_matches_power_iteration(spark, frame, pick):
    nodes = range(30)
    weights = {
        (pick.randrange(20), pick.randrange(28)): pick.randrange(1, 5)
        for _ in range(70)
    }
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / 30)
    for _ in range(7):
        dangling_mass = sum(ranks[node] for node in nodes if node not in out_weights)
        previous_ranks, ranks = ranks, dict.fromkeys(
            nodes, (0.15 + 0.85 * dangling_mass) / 30
        )
        for (source, target), weight in weights.items():
            ranks[target] += (
                0.85 * previous_ranks[source] * weight / out_weights[source]
            )
    edges = frame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source",
        "target",
        "weight",
    )
    actual = page_rank(spark.range(30).toDF("node"), edges, iterations=7, damping=0.85)
    assert collect_as_dict(actual, "node", "rank") == pytest.approx(ranks, rel=1e-12)


def test_labels_do_not_propagate_across_low_weight_bridge(frame):
    cliques = [
        (a, b, 0.5)
        for group in (range(5), range(5, 10), (10, 11))
        for a, b in combinations(group, 2)
    ]
    edges = add_reverse_edges(
        frame([*cliques, (0, 9, 0.2)], "source", "target", "weight")
    )
    assert collect_as_dict(propagate_labels(edges), "node", "label") == {
        node: node // 5 * 5 for node in range(12)
    }


def test_label_propagation_converges(spark):
    """The first eight nodes form a bipartite graph, whose labels would oscillate forever under synchronous updates."""
    bipartite = [(src, dst, 1.0) for src in range(4) for dst in range(4, 8)]
    lattice = [(node, node + step, 1.0) for node in range(10, 50) for step in (1, 2, 3)]
    edges = add_reverse_edges(
        spark.createDataFrame(
            bipartite + lattice, "source int, target int, weight double"
        )
    )
    labels = collect_as_dict(propagate_labels(edges), "node", "label")
    for node, label in labels.items():
        votes = [
            label,
            *(
                labels[src + dst - node]
                for src, dst, _ in bipartite + lattice
                if node in (src, dst)
            ),
        ]
        assert label == max(sorted(votes), key=votes.count)


def test_label_propagation_skips_converged_nodes(spark):
    num_nodes = 10_000
    edges = add_reverse_edges(
        spark.range(0, num_nodes, 2).selectExpr(
            "id AS source", "id + 1 AS target", "1D AS weight"
        )
    )
    assert edges.count() == num_nodes
    labels = {}
    assert (
        rows_shuffled(
            spark,
            lambda: labels.update(
                collect_as_dict(propagate_labels(edges), "node", "label")
            ),
        )
        < 12 * num_nodes
    )
    assert labels == {node: node // 2 * 2 for node in range(num_nodes)}


def test_running_sum_spans_partitions_including_null_keys(spark):
    df = spark.range(300).selectExpr("nullif(id % 3 div 2, 0) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_as_dict(
            with_exclusive_running_sum(df, ["key"], ["id"], "id", "total"),
            "id",
            "total",
        )
    assert actual == {
        n: sum(m for m in range(n) if m % 3 // 2 == n % 3 // 2) for n in range(300)
    }
