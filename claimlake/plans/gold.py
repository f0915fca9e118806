"""Gold views that enrich, score and summarise the current claims from both feeds.

Each view is defined once, as a SQL template with named inputs. This module binds the inputs to
DataFrames; the catalog substitutes table names instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.datasets import Dataset, Extract, open_dataset
from claimlake.feeds import CLAIM_FEEDS, DIAGNOSES, MEMBERS, PROVIDERS, Feed
from claimlake.feeds.claims import CLAIM_COLUMNS
from claimlake.feeds.members import SOURCE_COLUMNS
from claimlake.functions import money_sum
from claimlake.functions.masking import ADMIN_ROLE, member_columns_for
from claimlake.functions.risk import FRAUD_FLAG, FRAUD_SCORE
from claimlake.operators import union_all
from claimlake.operators.joins import lookup, skew_join_key
from claimlake.session import run_in_parallel
from claimlake.sources.scratch import materialize

ROLES = (ADMIN_ROLE, "analysts")

# One row per claim and diagnosis code. Validation guarantees at least one code per claim.
_CODE_LINES_SQL = f"""
    SELECT *, code || ': ' || coalesce(description, '') AS line
    FROM (SELECT *, posexplode_outer(icd10_codes) AS (pos, code) FROM {{claims}})
    LEFT JOIN (SELECT {skew_join_key("code")} AS code, description FROM {{diagnosis_ref}}) USING (code)
"""

# A claim id has at most one code list per feed, which bounds the size of the collect_list.
_DESCRIPTIONS_SQL = rf"""
    SELECT claim_id,
        array_join(sort_array(collect_list(struct(feed, pos, line))).line, '\n') AS icd10_code_descriptions
    FROM ({_CODE_LINES_SQL})
    GROUP BY claim_id
"""

# Descriptions come from a separate subquery with few columns. This lets Spark push filters down to
# the claim scans and prune the subquery when descriptions are not selected.
_ENRICHED_SQL = f"""
    SELECT c.claim_id, c.claim_date, c.amount, c.status,
        m.member_id, m.name AS member_name, m.region AS member_region, m.plan_type,
        p.provider_id, p.name AS provider_name, p.specialty, d.icd10_code_descriptions
    FROM {{claims}} c
    LEFT JOIN ({_DESCRIPTIONS_SQL}) d ON c.claim_id = d.claim_id
    LEFT JOIN {{members}} m ON c.member_id = {skew_join_key("m.member_id")}
    LEFT JOIN {{providers}} p ON c.provider_id = {skew_join_key("p.provider_id")}
"""

_SCORED_SQL = f"SELECT *, {FRAUD_SCORE} AS fraud_score, {FRAUD_FLAG} AS fraud_flag FROM {{enriched}}"

# Claims are pre-aggregated before the provider join, so the final grouping only merges unknown providers.
_SUMMARY_SQL = f"""
    WITH billed AS (
        SELECT provider_id, trunc(claim_date, 'month') AS month_start, status,
            count(*) AS claims, sum(amount) AS amount
        FROM {{claims}}
        GROUP BY ALL
    )
    SELECT p.provider_id, month_start, status, sum(claims) AS claim_count,
        {money_sum("amount")} AS total_amount,
        CAST(sum(amount) / sum(claims) AS decimal(22,6)) AS avg_amount
    FROM billed LEFT JOIN {{providers}} p ON billed.provider_id = p.provider_id
    GROUP BY ALL
"""

VIEWS = {
    "claims_enriched": _ENRICHED_SQL,
    "provider_monthly_summary": _SUMMARY_SQL,
    "claims_with_fraud_score": _SCORED_SQL,
}


def unified_select_exprs(
    feed: Feed, columns: tuple[str, ...] = tuple(CLAIM_COLUMNS)
) -> list[str]:
    """Build the select expressions that project a claim feed onto the unified claim schema."""
    column_exprs = (
        (
            name
            if name in feed.columns
            else f"CAST(NULL AS {CLAIM_COLUMNS[name]}) AS {name}"
        )
        for name in columns
    )
    return [f"'{feed.name}' AS feed", *column_exprs]


def current_claims(dataset: Dataset, *columns: str) -> DataFrame:
    """Union the silver claims from both feeds, selecting `feed` and `columns` (all by default)."""
    columns = columns or tuple(CLAIM_COLUMNS)
    return union_all(
        dataset.current(
            feed, *(name for name in columns if name in feed.columns)
        ).selectExpr(*unified_select_exprs(feed, columns))
        for feed in CLAIM_FEEDS
    )


def join_dimension(
    dataset: Dataset, df: DataFrame, feed: Feed, *columns: str
) -> DataFrame:
    """Left join silver member or provider columns. As in gold, unmatched ids become null."""
    dimension = dataset.current(feed, feed.key, *columns).selectExpr(
        "*", f"{feed.key} AS _known"
    )
    return (
        lookup(df, dimension, feed.key)
        .drop(feed.key)
        .withColumnRenamed("_known", feed.key)
    )


def filter_known_references(dataset: Dataset, df: DataFrame, *feeds: Feed) -> DataFrame:
    """Keep the rows whose foreign keys exist in the silver tables of `feeds`.

    Uses an inner join because Spark would push a semi join below any aggregation in `df`.
    """
    for feed in feeds:
        df = lookup(df, dataset.current(feed, feed.key), feed.key, how="inner")
    return df


def _publish(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df


def claims_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current claims from both feeds in one schema. An id in both feeds yields two rows."""
    return current_claims(open_dataset(spark, data_dir))


def claim_code_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim id's diagnosis codes as `code: description` lines, batch codes first."""
    dataset = open_dataset(spark, data_dir)
    return spark.sql(
        _DESCRIPTIONS_SQL,
        claims=current_claims(dataset, "claim_id", "icd10_codes"),
        diagnosis_ref=dataset.current(DIAGNOSES, "code", "description"),
    )


def claims_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich current claims with member, provider and diagnosis details, and register a temp view."""
    dataset = open_dataset(spark, data_dir)
    fact_columns = (
        "claim_id",
        "member_id",
        "provider_id",
        "claim_date",
        "amount",
        "status",
        "icd10_codes",
    )
    silver = {
        "claims": current_claims(dataset, *fact_columns),
        "members": dataset.current(MEMBERS, "member_id", "name", "region", "plan_type"),
        "providers": dataset.current(PROVIDERS, "provider_id", "name", "specialty"),
        "diagnosis_ref": dataset.current(DIAGNOSES, "code", "description"),
    }
    if isinstance(dataset, Extract):
        # An extract has no stored silver. Materialize it to parse the claims only once and give the
        # join planner accurate size statistics.
        silver = dict(
            zip(
                silver,
                run_in_parallel(spark, materialize, silver.values()),
                strict=True,
            )
        )
    return _publish(spark.sql(_ENRICHED_SQL, **silver), "claims_enriched")


def claims_with_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a rule-based fraud score and flag to each enriched claim, and register a temp view."""
    scored = spark.sql(_SCORED_SQL, enriched=claims_enriched(spark, data_dir))
    return _publish(scored, "claims_with_fraud_score")


def provider_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim count, total and mean amount by provider, month and status, and register a temp view."""
    dataset = open_dataset(spark, data_dir)
    summary = spark.sql(
        _SUMMARY_SQL,
        claims=current_claims(dataset, "provider_id", "claim_date", "amount", "status"),
        providers=dataset.current(PROVIDERS, "provider_id"),
    )
    return _publish(summary, "provider_monthly_summary")


def members_role_views(
    spark: SparkSession, data_dir: str, roles: tuple[str, ...] = ROLES
) -> DataFrame:
    """Return silver members with each role's masking applied, and register `members_<role>` temp views.

    Views do not enforce access control: anyone who can read the files can read unmasked values.
    """
    members = open_dataset(spark, data_dir).current(MEMBERS)

    def create_role_view(role: str) -> DataFrame:
        view_name = f"`members_{role.replace('`', '``')}`"
        role_view = _publish(
            members.selectExpr(member_columns_for(role, SOURCE_COLUMNS)), view_name
        )
        return role_view.select(F.lit(role).alias("reader_role"), "*")

    return union_all(map(create_role_view, roles))
