"""Role-based SQL access that masks member PII for non-admin callers."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.datasets import Lakehouse, open_dataset
from claimlake.feeds import MEMBERS
from claimlake.functions.masking import ADMIN_ROLE
from claimlake.operators import union_all
from claimlake.plans.catalog import Catalog
from claimlake.plans.gold import ROLES
from claimlake.plans.refresh import backfill
from claimlake.sources.scratch import materialize


def query_as_role(catalog: Catalog, query: str, role: str | None = None) -> DataFrame:
    """Run a query for a caller. Any role but `admins`, or none, sees `silver.members` masked.

    The role lives in a copy of the session that serves this one query, so it cannot pass to the next.
    """
    spark = catalog.spark
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.catalog.setCurrentDatabase(
        catalog.admin_database if role == ADMIN_ROLE else "default"
    )
    return session.sql(query)


def _query_for_each_role(
    catalog: Catalog, query: str, roles: Sequence[str | None]
) -> DataFrame:
    """Run a query as each role and union the results.

    Each result is materialized first; otherwise the whole union would run under a single role.
    """
    return union_all(
        materialize(query_as_role(catalog, query, role)).select(
            F.lit(role).cast("string").alias("reader_role"), "*"
        )
        for role in roles
    )


def _scratch_catalog(lake: Lakehouse) -> Catalog:
    catalog = Catalog(lake, f"scratch_{uuid4().hex[:8]}_")
    catalog.create()
    return catalog


def members_masked_sql(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str | None] = ("analysts", ADMIN_ROLE, None, "data-science"),
) -> DataFrame:
    """Members per email and birth date, by one statement on `silver.members`, as each role gets them."""
    dataset = open_dataset(spark, data_dir)
    lake = Lakehouse.scratch(dataset)
    backfill(lake, MEMBERS, dataset.raw(MEMBERS))
    catalog = _scratch_catalog(lake)
    query = f"""
        SELECT email, dob, count(*) AS member_count, count_if(is_active) AS active_members
        FROM {catalog.name("silver", MEMBERS.name)} GROUP BY email, dob
    """
    return _query_for_each_role(catalog, query, roles)


def masks_callable_in_sql(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Apply the SQL functions `ops.mask_email` and `ops.mask_dob` to every member row as each role."""
    dataset = open_dataset(spark, data_dir)
    catalog = _scratch_catalog(Lakehouse.scratch(dataset))
    dataset.conformed(MEMBERS).createOrReplaceTempView(
        view_name := f"{catalog.prefix}members"
    )
    query = f"""
        SELECT member_id, landed_at, {catalog.name("ops", "mask_email")}(email) AS email,
            {catalog.name("ops", "mask_dob")}(dob) AS dob
        FROM {view_name}
    """
    try:
        return _query_for_each_role(catalog, query, roles)
    finally:
        spark.catalog.dropTempView(view_name)
