"""The layered warehouse: namespaces, typed tables, full refreshes and the
load audit log.

Each layer is a catalog database.  A load writes a table's new rows to a folder
of its own; the audit row of that load names the folder, and once that row is
stored the table has its new contents.  Tables loaded together share one append,
so all of them change or none.  Pointing the catalog at the new folders comes
last and may be cut short: ``create_layers``, with which every job begins,
compares the catalog with the log and catches up.  The same step attaches the
tables in a new session.  Earlier folders are kept; ``superseded_folders`` lists
them.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")
AUDIT_DDL = ("run_id string, layer string, table_name string, rows_written bigint, status string, "
             "started_at timestamp, finished_at timestamp, error string")
# What the log also holds: the folder and columns that a load gave its table.
LOG_DDL = AUDIT_DDL + ", folder string, ddl string"


@dataclass
class Warehouse:
    """Tables of one warehouse: ``<prefix>_<layer>.<name>``, stored below ``<root>/<layer>``."""

    spark: SparkSession
    root: str
    prefix: str = "dwh"

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def create_layers(self) -> None:
        """Create the layer namespaces and the audit log if absent, and point
        every table at the folder of its last successful load."""
        for layer in (*LAYERS, "audit"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                           f"LOCATION '{self.root.rstrip('/')}/{layer}'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.audit_table} ({LOG_DDL}) "
                       f"USING parquet LOCATION '{self.location('audit', 'load_log')}'")
        for row in self._current_folders().collect():
            self._attach(*row)

    @property
    def audit_table(self) -> str:
        return self.table("audit", "load_log")

    def _current_folders(self) -> DataFrame:
        """(layer, table_name, folder, ddl) of each table's last published load: one row per table."""
        loads = self.spark.table(self.audit_table).where("folder IS NOT NULL")
        last = F.max_by(F.struct("folder", "ddl"), F.struct("finished_at", "run_id")).alias("last")
        return loads.groupBy("layer", "table_name").agg(last).select("layer", "table_name", "last.folder", "last.ddl")

    def new_folder(self, layer: str) -> str:
        """A folder that no table uses yet."""
        return self.location(layer, f"runs/{uuid.uuid4().hex}")

    def _attach(self, layer: str, name: str, folder: str, ddl: str) -> None:
        """Point a table at ``folder`` unless it is there or a view has taken its name since."""
        catalog, full_name = self.spark.catalog, f"{self.database(layer)}.{name}"
        if catalog.tableExists(full_name):
            if catalog.getTable(full_name).tableType == "VIEW":
                return
            if self.folder_of(layer, name) == _plain_path(folder):
                return
            self.spark.sql(f"DROP TABLE {self.table(layer, name)}")
        # Rows appended later lie in folders within.
        self.spark.sql(f"CREATE TABLE {self.table(layer, name)} ({ddl}) USING parquet "
                       f"OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'")

    def folder_of(self, layer: str, name: str) -> str:
        """Where a table's files lie now."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(layer, name)}")
        return _plain_path(described.where("col_name = 'Location'").first()["data_type"])

    def publish(self, audit_rows: list[tuple]) -> None:
        """Store the audit rows of ended loads at once, then attach the tables whose rows name a folder."""
        self.append_audit(audit_rows)
        for row in audit_rows:
            layer, name, folder, ddl = row[1], row[2], row[8], row[9]
            if folder:
                self.drop_view(layer, name)
                self._attach(layer, name, folder, ddl)

    def superseded_folders(self) -> DataFrame:
        """Folders of earlier loads that no table uses any more, for clearing up."""
        known = self.spark.table(self.audit_table).where("folder IS NOT NULL").select("layer", "table_name", "folder")
        return known.join(self._current_folders().select("folder"), "folder", "left_anti")

    def publish_view(self, layer: str, name: str, sql: str) -> None:
        """Create or replace a view; a table of the same name is dropped first."""
        target = self.table(layer, name)
        if self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"):
            kind = self.spark.catalog.getTable(f"{self.database(layer)}.{name}").tableType
            if kind != "VIEW":
                self.spark.sql(f"DROP TABLE {target}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {target} AS {sql}")

    def drop_view(self, layer: str, name: str) -> None:
        """Drop a view of that name, leaving a table of that name alone."""
        if self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"):
            if self.spark.catalog.getTable(f"{self.database(layer)}.{name}").tableType == "VIEW":
                self.spark.sql(f"DROP VIEW {self.table(layer, name)}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def append_audit(self, rows: list[tuple]) -> None:
        """Append audit records (one per table load) to the log, in a single file."""
        if rows:
            self.spark.createDataFrame(rows, LOG_DDL).coalesce(1).write.insertInto(self.audit_table)

    def audit_log(self) -> DataFrame:
        return self.spark.table(self.audit_table).drop("folder", "ddl")


def _plain_path(path: str) -> str:
    """A path as the catalog shows it, without the scheme that local files get there."""
    return re.sub(r"^file:/+", "/", path)


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)
