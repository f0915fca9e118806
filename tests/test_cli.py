"""End-to-end tests for the command-line interface."""

import json

import pytest

from claimlake.cli import main
from claimlake.feeds import CLAIMS_BATCH
from tests.results import rows
from tests.samples import batch_claim, to_claims_csv, event, write_landing_file


@pytest.fixture
def run(spark, lake, prefix):
    return lambda command, *args: main(
        [command, lake.root.path, "--prefix", prefix, *map(str, args)], spark
    )


def test_claims_are_loaded_corrected_and_reported(
    spark, lake, prefix, run, extract, tmp_path, capsys
):
    run(
        "backfill",
        extract(claims_stream=[event("E1", Amount=1)]),
        "--feed",
        "claims_stream",
    )
    write_landing_file(
        lake,
        CLAIMS_BATCH,
        "a.csv",
        to_claims_csv(batch_claim("C1", amount="$20")),
        landed=1,
    )
    write_landing_file(
        lake,
        CLAIMS_BATCH,
        "b.csv",
        to_claims_csv(batch_claim("C2", amount="300", notes="a\nb")),
        landed=2,
    )
    write_landing_file(lake, CLAIMS_BATCH, "headless.csv", "C3\n", landed=2)
    assert run("refresh", "--feed", "claims_batch", "--multiline", "claims_batch") == 1
    assert "refused headless.csv (WRONG_HEADER);" in capsys.readouterr().err

    run("replay")
    run("withdraw", "claims_batch", "2024-01-02")
    run("compact")
    assert f"{lake.root.path}/bronze/claims_batch/v" in capsys.readouterr().out
    run("sql", f"SELECT sum(amount) FROM {prefix}gold.claims_enriched")
    assert "|21.00" in capsys.readouterr().out
    run("monitor", "event_dedup")
    assert "|E1" in capsys.readouterr().out
    run("report", "amount_by_month", "--output", tmp_path / "report")
    assert rows(spark.read.parquet(str(tmp_path / "report")), "total_amount") == [(21,)]
    run("cluster", "--key", "member_id", "--max-files", 1)
    assert rows(spark.read.parquet(capsys.readouterr().out.strip()), "claim_id") == [
        ("C1",),
        ("E1",),
    ]


def test_unknown_root_or_delivery_is_rejected(lake, run):
    with pytest.raises(SystemExit, match="no lakehouse"):
        run("sql", "SELECT 1")
    assert not lake.root.exists()
    lake.bronze(CLAIMS_BATCH).create()
    with pytest.raises(SystemExit, match="no delivery"):
        run("withdraw", "claims_batch", "2020-01-01")
