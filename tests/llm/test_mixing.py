import math
from collections import Counter
from itertools import accumulate, count, pairwise, product

import pytest
from pyspark.sql import functions as F

from claimlake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpus import ODD_DOCUMENTS, make_df, with_conflicting_columns
from tests.results import rows

DOCS = [
    (n, "x" * (10 + n % 7), "aa", ["big", "big", "big", "small", None, "spam"][n % 6])
    for n in range(9000)
]
WEIGHTS = {"big": 1, "small": 2, None: 1, "absent": 5}


def test_poisson_quantile_inverts_cdf(spark):
    def expected_quantile(mean, level):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > level)
            if mean
            else 0
        )

    cases = list(
        product([0.0, 0.01, 1.0, 7.5, 2000.0], [1e-9, 0.3, 0.5, 0.99, 1 - 1e-7])
    )
    result_df = make_df(spark, cases, "mean double, level double").withColumn(
        "count", poisson_quantile(F.col("mean"), F.col("level"))
    )
    assert rows(result_df.coalesce(1), "count") == sorted(
        (expected_quantile(*case),) for case in cases
    )


def test_mix_sources_matches_weights_and_shuffles_deterministically(spark):
    mixed = mix_sources(make_df(spark, DOCS), WEIGHTS, epochs=2).collect()
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"big": 4500, "small": 9000, None: 4500}, rel=0.05
    )
    copy_histogram = Counter(
        Counter(row.doc_id for row in mixed if row.source == "big").values()
    )
    assert [copy_histogram[1], copy_histogram[2]] == pytest.approx(
        [4500 / math.e, 2250 / math.e], rel=0.1
    )
    assert len({(row.doc_id, row["copy"]) for row in mixed}) == len(mixed)
    assert sum(prev.doc_id == curr.doc_id for prev, curr in pairwise(mixed)) < 20
    assert (
        mix_sources(
            make_df(spark, DOCS[::-1]).repartition(3), WEIGHTS, epochs=2
        ).collect()
        == mixed
    )
    assert (
        mix_sources(make_df(spark, DOCS), WEIGHTS, epochs=2, seed=1).collect() != mixed
    )


def test_default_weight_is_square_root_of_source_size(spark):
    docs = make_df(
        spark,
        [(1, "x" * 900, None, "a"), (2, "é" * 50, None, "b"), (3, None, None, "c")],
    )
    expected = [
        ("a", 900, 0.75, pytest.approx(750 / 900)),
        ("b", 100, 0.25, 2.5),
        ("c", 0, 0, 0),
    ]
    assert rows(compute_sampling_rates(docs)) == expected
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"a": -1})


def test_edge_case_rows_are_upsampled_unchanged(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(*row[:3], None) for row in ODD_DOCUMENTS]), "rate", "copy"
    )
    mixed_df = mix_sources(docs, epochs=12, copy=None)
    assert mixed_df.columns == docs.columns
    assert set(rows(mixed_df)) == set(rows(docs))
    assert rows(mix_sources(make_df(spark, []))) == []
