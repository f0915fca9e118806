from itertools import pairwise, product

import numpy as np
import pytest

from claimlake.llm.crf import Posterior
from claimlake.llm.languages import fit_language_model, identify_languages
from claimlake.llm.queries import predicted_languages
from tests.llm.corpus import (
    ODD_DOCUMENTS,
    SYLLABLES,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.results import rows


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on three languages. Two share the word `da`, so only context can disambiguate it."""
    texts = [
        (n, generate_prose(n, 300, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    docs = [
        (n, text if lang == "cc" else text.replace(". ", ". da "), lang, None)
        for n, text, lang in texts
    ]
    return fit_language_model(
        with_conflicting_columns(make_df(spark, docs + ODD_DOCUMENTS[:6]), "rank")
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.array([True, False, False, True, True, False, False])
    marginals = np.zeros((3, 7))
    transition_counts = np.zeros((3, 3))
    total_weight = 0
    for labels in product(range(3), repeat=7):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            emissions[labels, range(7)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        total_weight += weight
        marginals[labels, range(7)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    posterior = Posterior(emissions, transitions, start_mask)
    assert posterior.marginals() == pytest.approx(marginals / total_weight)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts / total_weight
    )


@pytest.mark.parametrize("known", [0, 499])
def test_evidence_propagates_in_both_directions_over_long_sequence(known):
    emissions = np.zeros((2, 500))
    emissions[0, known] = 50
    posterior = Posterior(
        emissions, np.log([[0.999, 0.001], [0.001, 0.999]]), np.arange(500) == 0
    )
    assert posterior.marginals()[0] == pytest.approx(
        (1 + 0.998 ** abs(np.arange(500) - known)) / 2
    )


def test_segments_code_switched_text_at_language_boundaries(spark, model):
    expected_segments = [
        ("cc", "барони кулемя тодыжи"),
        ("aa", "kalomi tane da suripo have"),
        ("bb", "Schungei da züachge"),
    ]
    text = " ".join(words for _, words in expected_segments)
    (row,) = identify_languages(
        make_df(spark, [(text,)], "text string"), model
    ).collect()
    assert [
        (segment.lang, text[segment.start : segment.end]) for segment in row.segments
    ] == expected_segments
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(5 / 11, abs=0.05))


def test_edge_case_rows_are_classified_or_undetermined(spark, model):
    docs = with_conflicting_columns(
        make_df(spark, [*ODD_DOCUMENTS, (1, "12 + ½ 😀", "aa", None)]),
        "score",
        "segments",
    )
    result = identify_languages(docs, model).collect()
    assert len(result) == len(ODD_DOCUMENTS) + 1
    for row in result:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])
        else:
            assert (
                row.lang_pred in (["aa"] if row.text.count(" ") > 50 else SYLLABLES)
                and 0 < row.score <= 1
            )
    assert rows(identify_languages(make_df(spark, []), model)) == []


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, []))
    assert rows(
        identify_languages(make_df(spark, [(1, "word", None, None)]), empty_model),
        "lang_pred",
    ) == [("und",)]


def test_predictions_are_accurate_on_held_out_documents(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/documents.parquet")
    held_out = (
        predicted_languages(spark, medium_data)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    ((count, accuracy),) = rows(held_out, "count(*)", "avg(int(lang = lang_pred))")
    assert count > 200 and accuracy > 0.98
