"""The layers as catalog databases, so that analysts can `SELECT * FROM gold.claims_enriched`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.datasets import REVIEWS, Lakehouse
from claimlake.feeds import CLAIM_FEEDS, FEEDS, MEMBERS, Feed
from claimlake.feeds.members import SOURCE_COLUMNS
from claimlake.functions.masking import ADMIN_ROLE, MEMBER_MASKS, member_columns_for
from claimlake.operators import union_all
from claimlake.plans import gold
from claimlake.session import run_in_parallel
from claimlake.sources.folders import Folder
from claimlake.sources.tables import Columns, to_ddl

LAYERS = ("bronze", "silver", "gold", "ops")


class Catalog:
    """Manages a lakehouse's catalog entries, in databases named `<prefix><layer>`.

    The entries are stateless, so a session without a shared metastore can recreate them at any
    time. Quarantine tables, per-role member views and masking functions are in `ops`.

    `silver.members` and the masking functions mask PII unless the session's current database is
    `admin_database`. The current database is the only session state visible to a persistent view.
    """

    def __init__(self, lake: Lakehouse, prefix: str = ""):
        self.spark = lake.spark
        self.lake = lake
        self.prefix = prefix
        self.admin_database = f"{prefix}{ADMIN_ROLE}".lower()

    def name(self, layer: str, object_name: str) -> str:
        """Return the qualified name of a catalog object."""
        return f"{self.prefix}{layer}.{object_name}"

    def exists(self) -> bool:
        """Return whether `create` has completed, both in the catalog and under the lakehouse root."""
        last_view = self.name("gold", "claims_with_fraud_score")
        return (self.lake.root / "gold").exists() and self.spark.catalog.tableExists(
            last_view
        )

    def create(self) -> None:
        """Create any missing folders, tables and views without modifying existing data."""
        for layer in LAYERS:
            folder = self.lake.root / layer
            folder.create()
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {folder.as_sql()}"
            )
        self._create_masks()
        (self.lake.root / "landing" / REVIEWS).create()
        (self.lake.root / "ops" / "checkpoints").create()
        run_in_parallel(self.spark, self._create_tables, FEEDS)
        for name, query in self._views().items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def follow(self, feed: Feed) -> None:
        """Update the feed's table locations to point at the current files after a write."""
        for name, (_, folder) in self._tables(feed).items():
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {folder.as_sql()}")

    def inventory(self) -> DataFrame:
        """List the tables under the lakehouse root and the gold views, with their row counts."""
        entries = [
            (layer, name, "table", qualified_name)
            for layer in ("bronze", "quarantine", "silver")
            for name in (self.lake.root / layer).names()
            if self.spark.catalog.tableExists(
                qualified_name := self._table_name(layer, name)
            )
        ]
        views = self.spark.sql(f"SHOW VIEWS IN {self.prefix}gold").collect()
        entries += [
            ("gold", view.viewName, "view", self.name("gold", view.viewName))
            for view in views
            if not view.isTemporary
        ]
        return union_all(
            self.spark.sql(
                f"""SELECT '{layer}' AS layer, '{name}' AS object_name, '{kind}' AS kind,
                    count(*) AS row_count FROM {qualified_name}"""
            )
            for layer, name, kind, qualified_name in entries
        )

    def _create_masks(self) -> None:
        location = (self.lake.root / "ops" / ADMIN_ROLE).as_sql()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.admin_database} LOCATION {location}"
        )
        for column, mask in MEMBER_MASKS.items():
            name = self.name("ops", f"mask_{column}")
            data_type = MEMBERS.columns[column]
            self.spark.sql(
                f"""CREATE OR REPLACE FUNCTION {name}({column} {data_type}) RETURNS {data_type}
                    RETURN if(current_database() = '{self.admin_database}', {column}, {mask})"""
            )

    def _table_name(self, layer: str, feed_name: str) -> str:
        if layer == "quarantine":
            return self.name("ops", f"{feed_name}_quarantine")
        return self.name(layer, feed_name)

    def _tables(self, feed: Feed) -> dict[str, tuple[Columns, Folder]]:
        """Map each of the feed's table names to its schema and location.

        Silver claims and members are views, so their backing tables are listed instead: base and
        changes tables for claims, and the unmasked table for members.
        """
        layer_tables = {
            "bronze": self.lake.bronze(feed),
            "quarantine": self.lake.quarantine(feed),
        }
        tables = {
            self._table_name(layer, feed.name): (table.columns, table.pattern())
            for layer, table in layer_tables.items()
        }
        silver = self.lake.silver(feed)
        location = silver.location()
        if feed.version is None:
            name = (
                self.name("ops", f"{feed.name}_stored")
                if feed.masks
                else self.name("silver", feed.name)
            )
            return {**tables, name: (silver.columns, location)}
        change_columns = {**silver.columns, **silver.CHANGE_COLUMNS}
        return {
            **tables,
            self.name("ops", f"{feed.name}_base"): (silver.columns, location / "base"),
            self.name("ops", f"{feed.name}_changes"): (
                change_columns,
                location / "changes",
            ),
        }

    def _create_tables(self, feed: Feed) -> None:
        self.lake.landing(feed).create()
        for table in (
            self.lake.bronze(feed),
            self.lake.quarantine(feed),
            self.lake.silver(feed),
        ):
            table.create()
        for name, (columns, folder) in self._tables(feed).items():
            if self.spark.catalog.tableExists(name):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {folder.as_sql()}")
            else:
                layout = (
                    self.lake.silver(feed).layout_sql()
                    if name.endswith("_base")
                    else ""
                )
                self.spark.sql(
                    f"""CREATE TABLE {name} ({to_ddl(columns)}) USING parquet
                        OPTIONS (recursiveFileLookup true) {layout} LOCATION {folder.as_sql()}"""
                )

    def _views(self) -> dict[str, str]:
        """Map each view name to its query, in dependency order."""
        silver_names = {feed.name: self.name("silver", feed.name) for feed in FEEDS}
        views = {
            silver_names[feed.name]: self.lake.silver(feed)
            .overlay_sql()
            .format(
                base=self.name("ops", f"{feed.name}_base"),
                changes=self.name("ops", f"{feed.name}_changes"),
            )
            for feed in CLAIM_FEEDS
        }
        masked_columns = ", ".join(
            (
                f"{self.name('ops', f'mask_{name}')}({name}) AS {name}"
                if name in MEMBER_MASKS
                else name
            )
            for name in self.lake.silver(MEMBERS).columns
        )
        views[silver_names[MEMBERS.name]] = (
            f"SELECT {masked_columns} FROM {self.name('ops', 'members_stored')}"
        )
        for role in gold.ROLES:
            role_columns = ", ".join(member_columns_for(role, SOURCE_COLUMNS))
            views[self.name("ops", f"members_{role}")] = (
                f"SELECT {role_columns} FROM {silver_names[MEMBERS.name]}"
            )
        claims_sql = " UNION ALL ".join(
            f"SELECT {', '.join(gold.unified_select_exprs(feed))} FROM {silver_names[feed.name]}"
            for feed in CLAIM_FEEDS
        )
        inputs = {
            **silver_names,
            "claims": f"({claims_sql})",
            "enriched": self.name("gold", "claims_enriched"),
        }
        for name, query in gold.VIEWS.items():
            views[self.name("gold", name)] = query.format(**inputs)
        return views
