"""A merge-on-read table whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cardtally.operators.merge import merge_upsert, get_latest_per_key
from cardtally.operators.shaping import create_empty_df
from cardtally.sources.catalog import external_table_exists
from cardtally.sources.files import Folder
from cardtally.sources.tables import AppendTable, SnapshotTable, Warehouse

# Compact the change log into the base table once it reaches this fraction of the base size, or this many batches.
REWRITE_AT_SHARE = 0.25
REWRITE_AT_BATCHES = 200

# SQL equivalent of ``merge_upsert``, for consumers that read through the catalog.
CURRENT_ROWS_VIEW = """CREATE OR REPLACE VIEW {view} AS SELECT * FROM (
    SELECT {columns} FROM {base} LEFT ANTI JOIN {changes} USING ({keys})
    UNION ALL
    SELECT inline(array(max_by(struct({columns}), struct({precedence})))) FROM (
        SELECT {columns} FROM {base} LEFT SEMI JOIN {changes} USING ({keys}) UNION ALL SELECT {columns} FROM {changes}
    ) GROUP BY {keys}
) WHERE {visible}"""


class UpsertTable:
    """A keyed table that resolves each key to the row version with the highest ``precedence``.

    Random keys spread updates across nearly every file, so copy-on-write would rewrite the whole
    table for every batch. Instead, batches are appended to a change log and merged with
    ``<name>_base`` on read, until they are compacted into a new base. Each base version has its own
    change log, so a new version replaces both atomically. Upserts are idempotent and order-independent.
    Deletes are tombstones: versions that are not ``visible`` but are retained to supersede older ones.
    ``precedence`` and ``visible`` are SQL expressions, and the ``<name>`` view exposes the current rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: str,
        visible: str = "true",
    ) -> None:
        self.name = f"{warehouse.namespace}.{name}"
        self.base = SnapshotTable(warehouse, f"{name}_base", schema)
        self._warehouse = warehouse
        self._short_name = name
        self._keys = list(keys)
        self._precedence = precedence
        self._visible = visible
        self._published: Folder | None = None

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self.base.current() is not None

    def load(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which must have unique keys, and return the stored rows."""
        stored_df = self.base.replace(rows)
        self._publish(self.base.current())
        return stored_df

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys, replacing existing rows of lower precedence."""
        base = self.base.current()
        if base is None:
            self.load(rows)
            return
        self._publish(base)
        change_log = self._changes_to(base)
        batch_no = change_log.next_batch_no()
        log_bytes = sum(folder.size() for folder in change_log.partitions().values())
        change_log.append(rows, batch_no)
        if batch_no >= REWRITE_AT_BATCHES or log_bytes > REWRITE_AT_SHARE * base.size():
            self.load(self._merged())

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self._merged().filter(self._visible)

    def latest_versions(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys_df`` (key columns only) in a single scan, including tombstones."""
        base_df, changes_df = self._parts()
        versions_df = base_df.unionByName(changes_df).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return get_latest_per_key(versions_df, self._keys, expr(self._precedence))

    def superseded(self) -> list[Folder]:
        """Return outdated and uncommitted base versions and their change logs, which new readers never access."""
        return [
            folder
            for base in self.base.superseded()
            for folder in (base, self._changes_to(base).folder)
        ]

    def _changes_to(self, base: Folder) -> AppendTable:
        name = f"{self._short_name}_changes_{base.name.rpartition('=')[2]}"
        return AppendTable(self._warehouse, name, self.base.schema)

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        spark = self.base.spark
        schema = self.base.schema
        base = self.base.current()
        if base is None:
            return create_empty_df(spark, schema), create_empty_df(spark, schema)
        return (
            spark.read.schema(schema).parquet(base.path),
            self._changes_to(base).rows(),
        )

    def _merged(self) -> DataFrame:
        return merge_upsert(*self._parts(), self._keys, expr(self._precedence))

    def _publish(self, base: Folder) -> None:
        if base == self._published:
            return
        change_log = self._changes_to(base)
        if not external_table_exists(self.base.spark, change_log.name):
            change_log.declare()
        view_sql = CURRENT_ROWS_VIEW.format(
            view=self.name,
            base=f"parquet.`{base.path.replace('`', '``')}`",
            changes=change_log.name,
            columns=", ".join(self.base.schema.names),
            keys=", ".join(self._keys),
            precedence=self._precedence,
            visible=self._visible,
        )
        self.base.spark.sql(view_sql)
        if self._published:
            self.base.spark.sql(
                f"DROP TABLE IF EXISTS {self._changes_to(self._published).name}"
            )
        self._published = base
