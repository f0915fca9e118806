import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimlake.llm import jaccard
from claimlake.llm.jaccard import JaccardJoin, drop_near_duplicates
from claimlake.llm.prefix_tree import PrefixTree
from tests.llm.corpus import (
    ODD_DOCUMENTS,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.results import sort_rows, rows

SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


def corpus():
    """Build a corpus with chains of small edits, one large cluster, pairs exactly at the threshold, and edge cases."""
    rng, texts = random.Random(4), []
    for seed in range(40):
        words = generate_prose(seed, rng.randint(3, 150)).split()
        for _ in range(rng.randint(1, 7)):
            texts.append(" ".join(words))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = [f"edit{len(texts)}"]
    base_words = generate_prose(99, 95).split()
    texts += [
        " ".join([*base_words[: n % 95], f"v{n % 7}", *base_words[n % 95 + 1 :]])
        for n in range(300)
    ]
    tokens = [f"w{n}" for n in range(23)]
    texts += [
        " ".join(tokens),
        " ".join(tokens[:20]),
        " ".join(tokens[4:]),
        "Two Words",
        "two\n words",
        "É a",
        "é a",
    ]
    docs = [(n, text, None, None) for n, text in enumerate(texts + texts[::9])]
    return [
        *docs,
        *ODD_DOCUMENTS,
        (None, texts[0], None, None),
        (-5, ODD_DOCUMENTS[6][1] + " more", None, None),
    ]


DOCS = corpus()


@pytest.fixture(scope="module")
def expected():
    """Compute shingle sets, similarity edges and each row's connected component by brute force."""
    tokenized = [(text or "").encode().lower().split() for _, text, *_ in DOCS]
    shingle_sets = [
        {tuple(words[pos : pos + 4]) for pos in range(max(len(words) - 3, 1)) if words}
        for words in tokenized
    ]
    edges = {}
    components = [{row} for row in range(len(DOCS))]
    for left, right in combinations(range(len(DOCS)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if intersection_size and 100 * intersection_size >= 85 * union_size:
            edges[left, right] = intersection_size / union_size
            if right not in components[left]:
                for row in (merged := components[left] | components[right]):
                    components[row] = merged
    return shingle_sets, edges, components


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        make_df(spark, DOCS), "locator", "n_shingles", "others"
    )


@pytest.fixture(scope="module")
def join(docs):
    return JaccardJoin(docs, width=4, threshold=0.85)


def min_doc_id(row_indices):
    return min(
        (DOCS[row][0] for row in row_indices if DOCS[row][0] is not None), default=None
    )


@given(SETS, SETS, st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(1)]))
def test_prefix_tree_search_matches_brute_force(indexed_sets, probes, threshold):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens, _ in sets], np.array(
            [len(tokens) + unshared for tokens, unshared in sets]
        )

    hits = PrefixTree(*to_arrays(indexed_sets)).search(*to_arrays(probes), threshold)
    assert sorted(
        (set_index, *hit) for set_index, *matches in hits for hit in zip(*matches)
    ) == [
        (set_index, probe_index, len(left & right))
        for set_index, (left, left_unshared) in enumerate(indexed_sets)
        for probe_index, (right, right_unshared) in enumerate(probes)
        if len(left & right)
        >= threshold * (len(left | right) + left_unshared + right_unshared)
    ]


def test_clusters_and_degrees_match_brute_force(join, expected):
    shingle_sets, edges, components = expected
    degrees = np.bincount(np.ravel(list(edges)), minlength=len(DOCS))
    assert rows(join.groups().drop("set_first_id")) == sort_rows(
        (doc[0], len(shingle_sets[row]), min_doc_id(components[row]), degrees[row])
        for row, doc in enumerate(DOCS)
    )


def test_each_edge_between_distinct_shingle_sets_is_listed_once(join, expected):
    shingle_sets, edges, _ = expected
    min_ids = [
        min_doc_id(row for row, other in enumerate(shingle_sets) if other == shingles)
        for shingles in shingle_sets
    ]
    pairs = {
        (*sorted([min_ids[left], min_ids[right]]), similarity)
        for (left, right), similarity in edges.items()
        if similarity < 1
    }
    assert rows(join.pairs()) == sorted(pairs)
    assert 0.85 in edges.values()


def test_keeps_one_unchanged_row_per_cluster(join, docs, expected):
    deduplicated = join.first_of_groups(docs)
    assert deduplicated.columns == docs.columns
    clusters = set(map(frozenset, expected[2]))
    assert rows(deduplicated, "doc_id", "locator") == sort_rows(
        (min_doc_id(cluster), "mine") for cluster in clusters
    )


def test_large_clusters_skip_internal_comparisons_and_keep_external_edges(
    spark, monkeypatch
):
    def make_text(prefix, num_words, *extra_words):
        return " ".join(
            [
                *(f"common{n}" for n in range(200)),
                *(f"{prefix}{n}" for n in range(num_words)),
                *extra_words,
            ]
        )

    cluster_texts = [
        make_text(prefix, 50, f"{prefix}end{n}") for prefix in "abc" for n in range(600)
    ]
    # The first two are the only bridge between clusters a and b. The last matches just one member of c.
    boundary_texts = [
        make_text("a", 15),
        make_text("b", 15),
        make_text("c", 85),
        make_text("c", 130),
    ]
    docs = make_df(
        spark,
        [
            (n, text, None, None)
            for n, text in enumerate(cluster_texts + boundary_texts)
        ],
    )
    captured = []
    original_placements = jaccard._placements
    monkeypatch.setattr(
        jaccard,
        "_placements",
        lambda sets: captured.append(original_placements(sets)) or captured[0],
    )
    assert rows(drop_near_duplicates(docs, width=4, threshold=0.85), "doc_id") == [
        (0,),
        (1200,),
    ]
    assert captured[0].filter("visits").select("set_id").distinct().count() == 2


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(make_df(spark, []))) == []
