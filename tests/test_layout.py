"""Clustering preserves rows, balances file sizes and enables data skipping on every clustering key."""

from collections import defaultdict

import pytest

from claimlake.datasets import Extract
from claimlake.operators.clustering import cluster_by
from claimlake.plans.gold import current_claims
from claimlake.plans.layout import claims_clustered_layout, cluster_claims
from claimlake.sources.folders import Folder
from tests.results import expected_rows, rows
from tests.samples import batch_claim, event


def mean_scan_fraction(clustered_rows, key):
    """Return the fraction of rows a point lookup scans with min/max file skipping, averaged over non-null keys."""
    files = defaultdict(list)
    for row in clustered_rows:
        files[row.data_file].append(row[key])
    non_null = {
        name: [value for value in values if value is not None]
        for name, values in files.items()
    }
    file_stats = [
        (min(values), max(values), len(files[name]))
        for name, values in non_null.items()
        if values
    ]
    lookup_values = [value for values in non_null.values() for value in values]
    rows_scanned = sum(
        count
        for value in lookup_values
        for low, high, count in file_stats
        if low <= value <= high
    )
    return rows_scanned / len(lookup_values) / len(clustered_rows)


def test_lookup_by_date_or_provider_scans_few_claims(spark, medium_data):
    layout_df = claims_clustered_layout(spark, medium_data)
    claim_columns = layout_df.columns[:-1]
    assert rows(layout_df, *claim_columns) == expected_rows(
        "claims_unified", medium_data, ", ".join(claim_columns)
    )
    clustered_rows = layout_df.collect()
    assert len({row.data_file for row in clustered_rows}) <= 64
    assert (
        max(
            mean_scan_fraction(clustered_rows, key)
            for key in ("claim_date", "provider_id")
        )
        < 0.2
    )


@pytest.mark.parametrize(("keys", "reach"), [("a", 0.02), ("abc", 0.35)])
def test_lookup_by_any_clustering_key_skips_most_partitions(spark, keys, reach):
    points_df = spark.range(9000).selectExpr(
        *(f"pmod(xxhash64(id, '{key}'), 1000) AS {key}" for key in "abc")
    )
    clustered_rows = (
        cluster_by(points_df, list(keys), 64)
        .selectExpr("*", "spark_partition_id() AS data_file")
        .collect()
    )
    assert max(mean_scan_fraction(clustered_rows, key) for key in keys) < reach


def test_skewed_keys_are_spread_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS a", "if(id % 3 = 0, NULL, id % 97) AS b"
    )
    sizes_df = (
        cluster_by(skewed_df, ["a", "b"], 16)
        .selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
    )
    assert rows(sizes_df, "sum(count)", "max(count) < 2 * 9000 / 16") == [(9000, True)]
    with pytest.raises(ValueError, match="at least one key"):
        cluster_by(skewed_df, [], 16)


def test_rerun_overwrites_table_and_preserves_all_columns(spark, extract, tmp_path):
    folder = Folder(spark, tmp_path / "clustered")
    cluster_claims(Extract(spark, extract(claims_batch=[batch_claim("C0")])), folder)
    data = Extract(
        spark,
        extract(claims_batch=[batch_claim()], claims_stream=[event(ClaimDate=None)]),
    )
    actual = rows(cluster_claims(data, folder).read())
    assert len(actual) == 2 and actual == rows(current_claims(data))
