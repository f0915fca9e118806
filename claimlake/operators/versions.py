"""Record deduplication and version comparison for upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from claimlake.operators.ordering import top_n_per_group
from claimlake.sources.scratch import staged
from claimlake.sources.tables import KeyedTable

# Deliveries with at least this many rows have too many keys to broadcast.
BULK_ROWS = 250_000


def is_bulk(delivered: DataFrame) -> bool:
    """Return whether a delivery is large enough for data movement to dominate processing cost."""
    return delivered.count() >= BULK_ROWS


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order_by`, or an arbitrary row if no ordering is given."""
    if not order_by:
        return rows.dropDuplicates(list(key))
    return top_n_per_group(rows, key, order_by, 1, "_rank").drop("_rank")


def _is_newer_expr(version_col: str, other_version_col: str) -> str:
    return f"coalesce({version_col} > {other_version_col}, {other_version_col} IS NULL)"


def compare_versions(
    target_df: DataFrame,
    offers: DataFrame,
    key: str,
    version: str,
    arrival_col: str = "landed_at",
    bulk: bool = False,
) -> DataFrame:
    """Label each incoming row in `offers` with its upsert `outcome`: INSERTED, UPDATED, KEPT or TIED.

    Both inputs must have one row per key. A row replaces an earlier arrival if its version is
    strictly greater or the earlier version is null. Arrival time is read from a column, so
    processing a delivery out of order gives the same result. Rows with the same arrival time and
    version are tied.

    Only the key, version and arrival columns of `target_df` are read. Unless `bulk` is set, the
    target is first filtered to the incoming keys with a semi join, which evaluates `offers` twice.
    """
    lookup_df = (
        target_df.hint("merge")
        if bulk
        else target_df.join(offers.selectExpr(key), key, "left_semi")
    )
    stored_versions_df = lookup_df.selectExpr(
        key, f"struct({version}, {arrival_col}) AS _stored"
    )
    should_update_expr = f"""if(
        {arrival_col} >= _stored.{arrival_col},
        {_is_newer_expr(version, f"_stored.{version}")},
        NOT {_is_newer_expr(f"_stored.{version}", version)}
    )"""
    outcome_expr = f"""CASE
        WHEN _stored IS NULL THEN 'INSERTED' WHEN _stored = struct({version}, {arrival_col}) THEN 'TIED'
        WHEN {should_update_expr} THEN 'UPDATED' ELSE 'KEPT'
    END"""
    return offers.join(stored_versions_df, key, "left").selectExpr(
        *offers.columns, f"{outcome_expr} AS outcome"
    )


def get_upsert_candidates(
    table: KeyedTable, offers: DataFrame, version: str, bulk: bool = False
) -> DataFrame:
    """Return the incoming rows that are not superseded by a stored row, with their `outcome`."""
    (key,) = table.key
    return compare_versions(table.read(), offers, key, version, bulk=bulk).filter(
        "outcome != 'KEPT'"
    )


def _arrived_after(rows: DataFrame, other_rows: DataFrame) -> bool:
    (earliest_arrival,) = rows.selectExpr("unix_micros(min(landed_at))").first()
    (latest_other_arrival,) = other_rows.selectExpr(
        "unix_micros(max(landed_at))"
    ).first()
    return (
        None not in (earliest_arrival, latest_other_arrival)
        and earliest_arrival > latest_other_arrival
    )


@contextmanager
def newer_rows(
    table: KeyedTable,
    offers: DataFrame,
    version: str,
    settle: Callable[[DataFrame], DataFrame],
    delivered: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the rows to upsert for `offers`, using `settle` to resolve ties with stored rows.

    `delivered` holds the persisted raw rows that `offers` was selected from. If it is a bulk
    delivery and all its rows arrived after the table's rows, ties are impossible and the rows to
    upsert are selected in a single pass.
    """
    if table.progress().version == 0:
        yield offers
        return
    bulk = delivered is not None and is_bulk(delivered)
    if bulk and _arrived_after(delivered, table.read()):
        yield get_upsert_candidates(table, offers, version, bulk).drop("outcome")
        return
    with staged(
        table.spark, get_upsert_candidates(table, offers, version, bulk)
    ) as staged_df:
        tied_df = staged_df.filter("outcome = 'TIED'")
        untied_df = staged_df.filter("outcome != 'TIED'").drop("outcome")
        yield (
            untied_df
            if tied_df.isEmpty()
            else untied_df.union(settle(tied_df).selectExpr(*untied_df.columns))
        )
