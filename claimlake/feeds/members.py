"""Member feed, ingested as full snapshots of the enrolment database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.feeds.feed import AS_OF, Feed
from claimlake.functions.clock import utc_date
from claimlake.functions.masking import MEMBER_MASKS
from claimlake.functions.parsing import matches
from claimlake.operators.rules import Rule, not_null_rule
from claimlake.sources.landing import ORIGIN_COLUMNS, Snapshots

# Maps enrolment table columns to lakehouse column names.
HEADER = {
    "MemberID": "member_id",
    "Name": "name",
    "DOB": "dob",
    "Gender": "gender",
    "Region": "region",
    "PlanType": "plan_type",
    "EffectiveDate": "effective_date",
    "Email": "email",
    "IsActive": "is_active",
    "LastUpdated": "last_updated",
}

SOURCE_COLUMNS = {
    **dict.fromkeys(HEADER.values(), "string"),
    "dob": "timestamp",
    "effective_date": "timestamp",
    "is_active": "boolean",
    "last_updated": "timestamp",
}

# Member attributes: all source columns except the key and the update timestamp.
ATTRIBUTES = tuple(
    name for name in SOURCE_COLUMNS if name not in ("member_id", "last_updated")
)

# Validation constraints for birth date, email address and gender.
EARLIEST_BIRTH = "1900-01-01"
MAX_AGE_YEARS = 120
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
GENDERS = ("M", "F", "O", "U")

_OLDEST_BIRTH = (
    f"greatest(DATE '{EARLIEST_BIRTH}', add_months({AS_OF}, {-12 * MAX_AGE_YEARS}))"
)


def _normalise(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "trim(member_id) AS member_id",
        "trim(name) AS name",
        f"{utc_date('dob')} AS dob",
        "upper(trim(gender)) AS gender",
        "trim(region) AS region",
        "trim(plan_type) AS plan_type",
        f"{utc_date('effective_date')} AS effective_date",
        "lower(trim(email)) AS email",
        "is_active",
        "last_updated",
        "landed_at",
        *ORIGIN_COLUMNS,
    )


MEMBERS = Feed(
    name="members",
    source=Snapshots(HEADER),
    raw_columns={**SOURCE_COLUMNS, "landed_at": "timestamp"},
    prepare=_normalise,
    columns={
        **SOURCE_COLUMNS,
        "dob": "date",
        "effective_date": "date",
        "landed_at": "timestamp",
    },
    rules=(
        not_null_rule("MISSING_MEMBERID", "member_id"),
        Rule("INVALID_DOB", f"dob >= {_OLDEST_BIRTH} AND dob <= {AS_OF}"),
        Rule("INVALID_EMAIL", matches("email", EMAIL_PATTERN), null_passes=True),
        Rule("INVALID_EFFECTIVE_DATE", f"effective_date <= {AS_OF}"),
        Rule("INVALID_GENDER", f"gender IN {GENDERS}"),
    ),
    key="member_id",
    precedence=("last_updated DESC NULLS LAST", "landed_at DESC"),
    ties=ATTRIBUTES,
    masks=MEMBER_MASKS,
    required=("member_id",),
)
