"""Check every deterministic job against its SQL definition on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimlake.jobs import REPORTS
from tests.odd_rows import EdgeCaseGenerator
from tests.results import DEFINITIONS, assert_matches_sql
from tests.samples import write_extract

SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")
EMPTY_INPUT_ROW_COUNTS = {"approx_feed_profile": 13, "claim_volume_forecast": 28}


def check(spark, name, tables, folder):
    result_df = REPORTS[name](spark, folder)
    assert not SLOW_OPERATORS.search(
        result_df._jdf.queryExecution().sparkPlan().toString()
    )
    if name in DEFINITIONS:
        assert_matches_sql(result_df, DEFINITIONS.query(name), folder)
    elif tables == "empty":
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    else:
        assert result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark, small_data, tmp_path_factory):
    """Run the selected checks concurrently, since jobs on such small inputs spend most of their time waiting."""
    folders = {
        "typical": small_data,
        "odd": write_extract(
            tmp_path_factory.mktemp("odd"), **EdgeCaseGenerator(1).tables()
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty")),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, **case, folder=folders[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("tables", ["typical", "odd", "empty"])
def test_job(checks, name, tables):
    checks[name, tables].result()
