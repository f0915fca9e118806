"""Model features are added to claims without shuffling the claims."""

import math

import pytest

from claimlake.models.features import with_list_price, with_target_encodings
from claimlake.sources.scratch import materialize
from tests.results import collect_as_dict, final_plan, rows, rows_shuffled, settings


def test_target_encoding_does_not_shuffle_claims_by_low_cardinality_column(spark):
    claims_df = materialize(
        spark.range(20_000).selectExpr(
            "md5(string(id)) AS claim_id", "id % 2 AS channel"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        encoded_df = with_target_encodings(claims_df, "channel", {"channel": 1})
        assert "hashpartitioning(channel" not in final_plan(encoded_df)
    assert rows(encoded_df, "min(channel_record)", "max(channel_record)") == [
        pytest.approx((-0.49995, 0.49995))
    ]


def test_list_price_is_consistent_for_short_and_long_procedure_lists(spark):
    code_lists = [
        ["a"],
        [" b"],
        ["a", None],
        ["b", "new", "b"],
        ["a", "b ", "new", None],
        ["a"] * 9,
        [],
        None,
    ]
    records = [(i, 99.0 if i else 9.0, codes) for i, codes in enumerate(code_lists)]
    claims_df = spark.createDataFrame(
        records, "id int, amount double, cpt_codes array<string>"
    )
    a = 10 ** (1.75 / 1.5)
    b = 10 ** (2.75 / 1.5)
    fallback = 10**1.5
    prices = [a, b, a + fallback, 2 * b + fallback, a + b + 2 * fallback, 9 * a]
    expected = dict(enumerate(map(math.log, prices)))
    assert collect_as_dict(
        with_list_price(claims_df, "id < 2"), "id", "log_price"
    ) == pytest.approx(expected, abs=1e-5)


def test_claims_with_few_procedures_are_priced_without_a_shuffle(spark):
    df = materialize(
        spark.range(5000).selectExpr(
            "id", "id AS amount", "array('a', string(id % 3)) AS cpt_codes"
        )
    )
    assert rows_shuffled(spark, lambda: with_list_price(df).collect()) < 1000
