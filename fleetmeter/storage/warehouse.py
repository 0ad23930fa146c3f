"""A warehouse of tables under a root folder, with one catalog namespace per layer for SQL users."""

import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmeter.functions.text import string_literal_sql
from fleetmeter.operators.lineage import new_work_folder
from fleetmeter.storage.folders import Folder
from fleetmeter.storage.tables import (
    DEFAULT_PARTITION,
    PartitionLayout,
    MissingTable,
    Table,
)

# The layer for tables that jobs use internally. They are not registered in the catalog.
INTERNAL = "_internal"

_PLACEHOLDER = re.compile(r"\$\{(\w+)\.(\w+)}")


def placeholder(layer: str, name: str) -> str:
    """Return a prefix-independent reference to a warehouse object, for use in view queries."""
    return f"${{{layer}.{name}}}"


class Warehouse:
    """Stores objects at <root>/<layer>/<name> and registers them as <prefix><layer>.<name> after every change.

    Storage is the source of truth: a session with an empty catalog can open the warehouse and call `publish_all`
    to restore its entries. The prefix lets several warehouses share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A namespace prefix may hold only letters, digits and underscores, not {prefix!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root).qualified_path()
        self.prefix = prefix
        self._tables: dict[str, Table] = {}

    @classmethod
    def empty(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse with a unique prefix in the cluster's shared folder."""
        return cls(
            spark, new_work_folder(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
        )

    def name(self, layer: str, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.prefix}{layer}.{name}"

    def path(self, layer: str, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{layer}/{name}"

    def table(
        self, layer: str, name: str, layout: PartitionLayout | None = None
    ) -> Table:
        """Return a handle to a table, which may not exist yet. Only writers need to pass `layout`."""
        path = self.path(layer, name)
        if path not in self._tables:
            on_change = (
                None if layer == INTERNAL else partial(self.publish, layer, name)
            )
            self._tables[path] = Table(self.spark, path, layout, on_change)
        table = self._tables[path]
        table.layout = layout or table.layout
        return table

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table or view through the catalog, publishing it first if it is not registered."""
        return self.spark.table(self._known_name(layer, name))

    def replace_table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows. The old rows stay readable during the write."""
        return self.table(layer, name).replace(df)

    def attach_files(
        self, layer: str, name: str, path: str, schema: StructType
    ) -> None:
        """Register externally written Parquet data in the catalog."""
        self._declare(
            layer,
            name,
            {
                "path": Folder(self.spark, path).qualified_path(),
                "schema": schema.jsonValue(),
            },
        )

    def replace_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a view and return its rows. The query references other objects via `placeholder`."""
        self._declare(layer, name, {"query": query})
        return self.spark.table(self.name(layer, name))

    def publish(self, layer: str, name: str) -> None:
        """Atomically point an object's catalog entry at its latest version."""
        table = self.table(layer, name)
        record = table.versions.latest_record()
        if record is None:
            raise MissingTable(f"No table has been built at {self.path(layer, name)}")
        location = string_literal_sql(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
        )
        if "query" in record:
            query = _PLACEHOLDER.sub(
                lambda match: self._known_name(*match.groups()), record["query"]
            )
            self._name_query(self.name(layer, name), query)
        elif "path" in record or DEFAULT_PARTITION in record["partitions"]:
            path = record.get("path") or table.folders()[DEFAULT_PARTITION]
            self._name_folder(
                self.name(layer, name), path, StructType.fromJson(record["schema"])
            )
        else:
            self._name_query(
                self.name(layer, name),
                _scan_sql(table, StructType.fromJson(record["schema"])),
            )

    def publish_all(self) -> list[str]:
        """Register all objects in this session's catalog without rebuilding them, and return their names."""
        objects = self._objects(Folder(self.spark, self.root).names())
        for layer, name in objects:
            self.publish(layer, name)
        return [self.name(layer, name) for layer, name in objects]

    def unused_folders(self) -> list[str]:
        """Return the `Table.unused_folders` of all tables."""
        objects = self._objects([*Folder(self.spark, self.root).names(), INTERNAL])
        tables = (
            self.table(*identifier)
            for identifier, record in objects.items()
            if "partitions" in record
        )
        return [folder for table in tables for folder in table.unused_folders()]

    def _objects(self, layers: list[str]) -> dict[tuple[str, str], dict]:
        identifiers = (
            (layer, name)
            for layer in layers
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        )
        return {
            identifier: record
            for identifier in identifiers
            if (record := self.table(*identifier).versions.latest_record())
        }

    def _declare(self, layer: str, name: str, record: dict) -> None:
        versions = self.table(layer, name).versions
        if record != versions.latest_record():
            versions.commit(versions.next_number(), record)
        self.publish(layer, name)

    def _known_name(self, layer: str, name: str) -> str:
        if not self.spark.catalog.tableExists(self.name(layer, name)):
            self.publish(layer, name)
        return self.name(layer, name)

    def _name_query(self, view_name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def _name_folder(self, table_name: str, path: str, schema: StructType) -> None:
        location = string_literal_sql(path)
        if not self.spark.catalog.tableExists(table_name):
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet LOCATION {location}"
            )
            return
        self.spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
        existing_columns = self.spark.table(table_name).columns
        if new_fields := [
            field for field in schema.toNullable() if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )


def _scan_sql(table: Table, schema: StructType) -> str:
    """Build a query over a table's current partition folders, so a view can switch all partitions atomically."""
    root = table.versions.path
    folders = [path.removeprefix(f"{root}/") for path in table.folders().values()]
    if not folders:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    return f"SELECT * FROM parquet.`{root.replace('`', '``')}/{{{','.join(folders)}}}`"
