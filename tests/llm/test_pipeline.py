import os

import pytest

import corpus_pipeline
from claimlake.sources.scratch import materialize
from tests.llm.corpus import (
    ODD_DOCUMENTS,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.results import rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (n, generate_prose(n, 200), "aa", "web" if n % 10 else "books")
        for n in range(120)
    ]
    dirty_rows = [
        (200, generate_prose(200, 200).upper(), "aa", "web"),
        (201, clean_rows[1][1], "aa", "web"),
        (202, clean_rows[2][1] + " and more", "aa", "web"),
        # The password is a dummy value for this test.
        (203, generate_prose(203, 200) + " password=made-up-only", "aa", "web"),
    ]
    docs = make_df(spark, clean_rows + dirty_rows + ODD_DOCUMENTS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs = with_conflicting_columns(
        docs, "kept", "locator", "centre", "secrets", "suspect", "rate", "copy", "ids"
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert {value for row in results[-2].collect() for value in row[5:]} == {"mine"}
    _, filtered, deduplicated, redacted, mixed = (
        rows(result, "doc_id") for result in results[:-1]
    )

    edge_case_ids = [9007, 9008, 9008, None]
    assert filtered == [
        (n,) for n in [*range(120), 201, 202, 203, 9007, 9008, *edge_case_ids[1:]]
    ]
    assert (
        deduplicated == redacted == [(n,) for n in [*range(120), 203, *edge_case_ids]]
    )
    masked_df = results[3].filter("text LIKE '%REDACTED%'")
    assert rows(masked_df, "doc_id", "right(text, 19)", "n_chars - length(text)") == [
        (203, "password=[REDACTED]", 0)
    ]
    assert set(mixed) < set(deduplicated) and len(set(mixed)) < len(mixed)
    assert rows(results[-1].filter("start = 0"), "doc_id") == mixed


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    docs = make_df(spark, ODD_DOCUMENTS).selectExpr("*", "bigint(NULL) AS n_chars")
    deduplicated, redacted, mixed, packed = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert rows(deduplicated) == rows(docs.distinct())
    assert rows(redacted) == [(*row[:4], len(row[1] or "")) for row in rows(docs)]
    assert set() < set(rows(mixed)) <= set(rows(docs))
    assert rows(packed.filter("start = 0"), "doc_id") == rows(docs, "doc_id")


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    make_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
