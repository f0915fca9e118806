import random
import re
from collections import Counter

import numpy as np
import pytest

from claimlake.llm.outliers import chi_square_quantile, fit_mcd
from claimlake.llm.quality import evaluate_quality, filter_by_quality, with_statistics
from tests.llm.corpus import (
    ODD_DOCUMENTS,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.results import sort_rows, rows


def expected_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0d]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_tabular_text(seed):
    return generate_prose(seed, 150).replace(" ", " | ")


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "A ",
        "é#",
        "\n",
        "\n",
        " ",
        "\r",
        " ",
        "long-word-of-many-bytes ",
        "y" * 70 + " ",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=n % 60)), None, None) for n in range(400)
    ] + ODD_DOCUMENTS
    stats_df = with_statistics(
        with_conflicting_columns(make_df(spark, docs), "n_words")
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert rows(stats_df, *columns) == sort_rows(
        (doc_id, *expected_text_stats(text)) for doc_id, text, *_ in docs
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_mcd_is_robust_to_one_third_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 80], [80, 100]])
    vectors = [
        *rng.multivariate_normal([5, -5], covariance, 4000),
        *rng.normal([35, -35], 2, (2000, 2)),
    ]
    points = make_df(
        spark,
        [("all", list(vector)) for vector in vectors],
        "cohort string, vector array<double>",
    )
    (estimate,) = fit_mcd(points, 2).collect()
    whitener = np.reshape(estimate.whitener, (2, 2))
    assert estimate.center == pytest.approx([5, -5], abs=0.7)
    assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(covariance, rel=0.15)


def test_quality_baseline_is_fitted_per_source_and_ignores_duplicates(spark):
    good_rows = [(n, generate_prose(n, 60 + 3 * n), "aa", "web") for n in range(150)]
    good_rows += [(200 + n, make_tabular_text(n), "aa", "tables") for n in range(70)]
    good_rows += [
        (300, generate_prose(300, 50), "aa", "rare"),
        (301, generate_prose(301, 90), "zz", None),
    ]
    bad_rows = [(400 + n, make_tabular_text(400), "aa", "web") for n in range(300)]
    bad_rows += [
        (800, generate_prose(800, 200).upper(), "aa", "web"),
        (801, generate_prose(801, 200).upper(), "aa", "rare"),
        (802, generate_prose(802, 49), "aa", "web"),
        (803, "again and " * 100, "aa", "web"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, good_rows + bad_rows + ODD_DOCUMENTS),
        "kept",
        "center",
        "n_words",
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    expected_ids = [row[0] for row in good_rows] + [9007, 9008, 9008, 9008, None]
    assert rows(filtered_df, "doc_id", "kept") == sort_rows(
        (doc_id, "mine") for doc_id in expected_ids
    )


@pytest.mark.parametrize("docs", [[], ODD_DOCUMENTS[:4]])
def test_falls_back_to_base_rule_without_training_data(spark, docs):
    quality_df = evaluate_quality(make_df(spark, docs))
    assert rows(quality_df, "base_failed", "distance", "kept") == [
        (True, None, False)
    ] * len(docs)
