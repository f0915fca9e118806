"""Tests for the physical plan properties that jobs rely on when data is large or skewed."""

import re

from claimlake.datasets import Extract
from claimlake.feeds import CLAIMS_BATCH
from claimlake.fraud.identities import member_duplicate_pairs
from claimlake.operators import aggregate
from claimlake.operators.episodes import join_within
from claimlake.operators.joins import lookup
from claimlake.operators.ordering import top_n_per_group
from claimlake.operators.similarity import (
    find_overlapping_sets,
    find_pairs_within_two_edits,
)
from claimlake.operators.versions import get_upsert_candidates
from claimlake.plans.gold import claims_enriched
from claimlake.plans.refresh import backfill
from claimlake.reports.costs import cost_per_member_month
from claimlake.reports.dashboards import amount_by_month
from claimlake.sources.scratch import materialize
from tests.results import final_plan, rows, settings
from tests.samples import batch_claim, diagnosis, member, provider

# Scale down Spark's size thresholds so that a few thousand rows count as a large dataset.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def test_lookup_uses_skew_join_even_when_right_side_is_aggregated(spark):
    ids = spark.range(0, 90_000, numPartitions=8)
    facts = ids.selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id))")
    with settings(spark, SKEW_JOIN_SETTINGS):
        joined = lookup(facts, aggregate(facts, ["key"], size="count(*)"), "key")
        assert "skew=true" in final_plan(joined.selectExpr("max(hash(*))"))


def test_top_n_applies_partial_limit_before_shuffle(spark):
    facts = spark.range(100).selectExpr("id % 2 AS key", "id")
    top_rows = top_n_per_group(facts, ["key"], ["id DESC"], 2, "place")
    assert "row_number(), 2, Partial" in final_plan(top_rows)
    assert rows(top_rows) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]


def test_dashboard_parses_json_once_and_prunes_notes_column(spark, small_data):
    plan = final_plan(amount_by_month(spark, small_data))
    assert plan.count("from_json(StructField(ClaimID") == 1
    assert "notes" not in plan


def test_claims_enriched_uses_skew_joins_for_member_and_provider(spark, extract):
    def make_skewed_claim(index):
        member_no, provider_no = (
            0 if index % 3 == remainder else index for remainder in (0, 1)
        )
        return batch_claim(
            f"C{index}", member_id=f"M{member_no}", provider_id=f"P{provider_no}"
        )

    data_dir = extract(
        claims_batch=[make_skewed_claim(i) for i in range(20_000)],
        members=[member("M0")],
        providers=[provider("P0")],
        diagnosis_ref=[diagnosis()],
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        plan = final_plan(claims_enriched(spark, data_dir).selectExpr("max(hash(*))"))
    assert "(skew=true) [member_id" in plan
    assert "(skew=true) [provider_id" in plan


def test_claims_enriched_prunes_unused_description_aggregation(spark, small_data):
    assert "collect_list" not in final_plan(
        claims_enriched(spark, small_data).select("plan_type", "amount")
    )


def test_small_delivery_does_not_shuffle_or_rewrite_silver(spark, lake, extract):
    def make_delivery(*claims):
        return Extract(spark, extract(claims_batch=list(claims))).raw(CLAIMS_BATCH)

    backfill(
        lake, CLAIMS_BATCH, make_delivery(*(batch_claim(f"C{i}") for i in range(100)))
    )
    updates = make_delivery(
        batch_claim("C1", 11),
        batch_claim("C2", 11, ingest_timestamp="2024-02-01 00:00:00"),
    )
    silver = lake.silver(CLAIMS_BATCH)
    candidates = get_upsert_candidates(
        silver, materialize(CLAIMS_BATCH.latest(updates)), CLAIMS_BATCH.version
    )
    assert "hashpartitioning" not in final_plan(candidates)
    backfill(lake, CLAIMS_BATCH, updates)
    assert rows(
        spark.read.parquet(f"{silver.location().path}/changes/*"), "claim_id"
    ) == [("C2",)]

    with settings(spark, SKEW_JOIN_SETTINGS):
        upsert = get_upsert_candidates(
            silver, materialize(CLAIMS_BATCH.latest(updates)), CLAIMS_BATCH.version
        )
        for plan in (final_plan(silver.read()), final_plan(upsert)):
            assert (
                "Exchange"
                not in plan[: plan.index("Bucketed: true")].rpartition("SortMergeJoin")[
                    2
                ]
            )

        enriched = claims_enriched(spark, lake.root.path)
        assert "Generate" not in final_plan(enriched.selectExpr("sum(amount)"))
        date_filter_plan = final_plan(enriched.filter("claim_date = DATE '2024-01-05'"))
        assert re.search(r"PushedFilters: \[[^]]*EqualTo\(claim_date", date_filter_plan)


def test_member_coverage_months_are_not_broadcast(spark, extract):
    data_dir = extract(
        claims_batch=[batch_claim()], members=[member(f"M{i}") for i in range(50)]
    )
    costs = cost_per_member_month(spark, data_dir)
    assert "BroadcastHashJoin [member_id" not in final_plan(costs)
    assert rows(costs, "member_months", "cost_per_member") == [(50, 2)]


def assert_not_skewed(df, expected_count):
    partition_sizes = aggregate(df, ["spark_partition_id()"], size="count(*)")
    ((actual_count, max_partition_size),) = rows(
        partition_sizes, "sum(size)", "max(size)"
    )
    assert actual_count == expected_count and max_partition_size < expected_count / 10


def test_duplicate_pairs_are_not_skewed_when_many_members_share_a_name(spark, extract):
    data_dir = extract(members=[member(f"M{i}") for i in range(3000)])
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert_not_skewed(member_duplicate_pairs(spark, data_dir), 4_498_500)


def test_join_within_distributes_hot_key_across_partitions(spark):
    left, right = (
        spark.range(3000).selectExpr("id % 1 AS key", f"timestamp_seconds(id) {ts_col}")
        for ts_col in "ab"
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert_not_skewed(join_within(left, right, "key", "a", "b", 168), 9_000_000)


def test_overlapping_sets_uses_blocked_self_join_for_third_hub(spark):
    owner_items = spark.range(600).selectExpr(
        "id AS owner", "explode(array(1, 2, 3)) AS item"
    )
    totals = find_overlapping_sets(owner_items, "owner", "item", 3).selectExpr(
        "count(*)", "min(shared)"
    )
    assert re.search(
        r"hashpartitioning\(item#\d+, _left#\w+, _right#", final_plan(totals)
    )
    assert totals.collect() == [(179_700, 3)]


def test_two_items_shared_by_all_sets_do_not_cause_join_explosion(spark):
    """A self-join on either shared item would produce five billion rows."""
    owner_items = spark.range(100_000).selectExpr(
        "id AS owner", "explode(array(-1, -2, id div 2)) AS item"
    )
    assert rows(
        find_overlapping_sets(owner_items, "owner", "item", 3),
        "count(*)",
        "max(shared)",
    ) == [(50_000, 3)]


def test_edit_distance_join_avoids_all_pairs_comparison_in_large_block(spark):
    """Comparing all pairs in the block would take about 800 million edit distance computations."""
    texts = spark.range(40_000).selectExpr(
        "0 AS block", "md5(string(id div 2)) || id % 2 AS text"
    )
    assert find_pairs_within_two_edits(texts, "block", "text").count() == 20_000
