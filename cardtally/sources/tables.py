"""Versioned tables with atomic commits.

Each write goes to a new ``version=<n>`` folder and is committed by adding a marker file, so a failed
job leaves the table unchanged and existing DataFrames keep reading their original snapshot. The
catalog is then updated to point at the new files. Data is never overwritten in place. Between writes,
``superseded`` lists the folders that a retention policy may delete, and ``vacuum`` deletes the subset
written by the current run. Each table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from cardtally.operators.shaping import conform_to_schema, create_empty_df
from cardtally.schemas import LONG, STRING, record
from cardtally.scratch import new_folder
from cardtally.sources import catalog
from cardtally.sources.csv_files import LOSSLESS_READ_OPTIONS, LOSSLESS_WRITE_OPTIONS
from cardtally.sources.files import Folder

# Append tables compact earlier batches to stay within this number of folders.
MAX_BATCH_FOLDERS = 32


class Warehouse:
    """A root folder for tables and their catalog namespace, which is created if missing."""

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = "cardtally"
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.namespace = namespace
        self.own_versions: set[Folder] = set()
        catalog.create_namespace(spark, namespace, self.root.path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse in the shared scratch folder."""
        return cls(
            spark, new_folder(spark, "warehouse").path, f"cardtally_{uuid.uuid4().hex}"
        )

    def replace_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite a table with the data and schema of ``rows``, and return the stored rows."""
        return SnapshotTable(self, name, rows.schema).replace(rows)


class Versions:
    """The numbered version folders of a table. Only committed versions are visible to readers."""

    COLUMN = "version"
    MARKER = "_FINISHED"
    # Stores the last allocated version number to avoid listing all versions.
    LAST_NUMBER = "_LAST_VERSION"

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def all(self) -> list[Folder]:
        """Return all versions, including uncommitted ones."""
        return list(self._folder.partitions(self.COLUMN).values())

    def newest(self) -> Folder | None:
        """Return the latest committed version, if any."""
        versions = map(self._numbered, range(self._last_number(), 0, -1))
        return next((version for version in versions if version.has(self.MARKER)), None)

    @contextmanager
    def new(self) -> Iterator[Folder]:
        """Yield the next version's folder and commit it if the block succeeds."""
        version_no = self._last_number() + 1
        self._folder.write_text(self.LAST_NUMBER, str(version_no))
        yield self._numbered(version_no)
        self._numbered(version_no).mark(self.MARKER)

    def _numbered(self, version_no: int) -> Folder:
        return self._folder / f"{self.COLUMN}={version_no}"

    def _last_number(self) -> int:
        if self._folder.has(self.LAST_NUMBER):
            # The file is unreadable during a write or after an interrupted one.
            with suppress(Py4JJavaError, ValueError):
                return int(self._folder.read_text(self.LAST_NUMBER))
        return max(map(int, self._folder.partitions(self.COLUMN)), default=0)


class _Table(ABC):
    def __init__(self, warehouse: Warehouse, name: str, schema: StructType) -> None:
        self.spark = warehouse.spark
        self.name = f"{warehouse.namespace}.{catalog.validate_identifier(name)}"
        self.folder = warehouse.root / name
        self.schema = schema
        self._versions = Versions(self.folder)
        self._own_versions = warehouse.own_versions

    def current(self) -> Folder | None:
        """Return the latest committed version's folder, or None if there is none."""
        return self._versions.newest()

    def require(self) -> Folder:
        """Return the latest committed version's folder, or raise ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(
                f"table {self.name} has not been written to {self.folder.path}"
            )
        return version

    def vacuum(self) -> list[Folder]:
        """Delete superseded folders written through this ``Warehouse`` instance and return the remaining ones.

        This invalidates DataFrames created before the last write.
        """
        for folder in self.superseded():
            if not self._own_versions.isdisjoint((folder, folder.parent)):
                folder.remove()
        return self.superseded()

    @abstractmethod
    def superseded(self) -> list[Folder]:
        """Return the outdated and uncommitted folders, which new readers never access."""

    @abstractmethod
    def declare(self) -> None:
        """Recreate the catalog entry from the stored files, e.g. after catalog metadata is lost."""

    @abstractmethod
    def _repoint(self, version: Folder) -> None:
        """Point the existing catalog entry at ``version``."""

    @contextmanager
    def _writing(self) -> Iterator[Folder]:
        is_registered = catalog.external_table_exists(self.spark, self.name)
        with self._versions.new() as version:
            self._own_versions.add(version)
            yield version
        if is_registered:
            self._repoint(version)
        else:
            self.declare()


class SnapshotTable(_Table):
    """A table that is created on the first write and fully replaced on each later one."""

    file_format = "parquet"
    read_options: dict[str, str] = {}
    write_options: dict[str, str] = {}

    def read(self) -> DataFrame:
        """Read the table, raising ``FileNotFoundError`` if it has never been written."""
        return self._load(self.require())

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        version = self.current()
        return (
            self._load(version) if version else create_empty_df(self.spark, self.schema)
        )

    def read_or_create(self, build_initial_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, initializing it from ``build_initial_df()`` if it has never been written."""
        version = self.current()
        return self._load(version) if version else self.replace(build_initial_df())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself, and return the stored rows."""
        with self._writing() as version:
            conform_to_schema(rows, self.schema).write.format(self.file_format).options(
                **self.write_options
            ).save(version.path)
        return self._load(version)

    def replacing(self) -> AbstractContextManager[Folder]:
        """Return a context manager that yields a new version folder and commits it if the block succeeds."""
        return self._writing()

    def superseded(self) -> list[Folder]:
        current = self.current()
        return [version for version in self._versions.all() if version != current]

    def declare(self) -> None:
        catalog.declare_external_table(
            self.spark,
            self.name,
            self.require().path,
            self.schema,
            self.file_format,
            self.read_options,
        )

    def _repoint(self, version: Folder) -> None:
        catalog.point_table(self.spark, self.name, version.path)

    def _load(self, version: Folder) -> DataFrame:
        return self.spark.read.load(
            version.path, self.file_format, self.schema, **self.read_options
        )


class CsvExport(SnapshotTable):
    """A snapshot table stored as CSV with headers: one file per partition, named in partition order."""

    file_format = "csv"
    read_options = LOSSLESS_READ_OPTIONS
    write_options = LOSSLESS_WRITE_OPTIONS


class PartitionedTable(_Table):
    """A table partitioned by a non-null column, with partition-level overwrites.

    Writes do not trigger a shuffle.
    """

    # Per-version manifest of the table's partition folders, both new and inherited.
    _LISTING = "_PARTITIONS"
    # Spark's placeholder for null in partition folder names.
    _NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, partition_by: str
    ) -> None:
        super().__init__(warehouse, name, schema)
        self.partition_by = partition_by

    def partitions(self) -> dict[str, Folder]:
        """Map each partition value to its folder in the latest version that wrote it."""
        version = self.current()
        paths = version.read_text(self._LISTING).splitlines() if version else []
        return {path.rpartition("=")[2]: self.folder / path for path in paths}

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        return self.read_with_files().select(self.schema.names)

    def read_with_files(self) -> DataFrame:
        """Read the table with a ``stored_in`` struct holding the ``path`` and ``size`` of each row's data file."""
        paths = [folder.path for folder in self.partitions().values()]
        if not paths:
            return create_empty_df(
                self.spark,
                record(self.schema, stored_in=record(path=STRING, size=LONG)),
            )
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        file_metadata = expr(
            "struct(_metadata.file_path AS path, _metadata.file_size AS size) AS stored_in"
        )
        return reader.parquet(*paths).select(*self.schema.names, file_metadata)

    def replace(
        self, rows: DataFrame, set_aside: Callable[[DataFrame], Any] | None = None
    ) -> Any:
        """Overwrite the entire table with ``rows``. See ``replace_partitions`` for ``set_aside``."""
        return self.replace_partitions(
            rows, dropped=self.partitions(), set_aside=set_aside
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Iterable[object] = (),
        dropped: Iterable[object] = (),
        set_aside: Callable[[DataFrame], Any] | None = None,
    ) -> Any:
        """Overwrite the partitions in ``rows``. Of the rest, truncate those in ``values`` and drop those in ``dropped``.

        If a ``set_aside`` callback is given, rows with a null partition value are passed to it instead of being
        kept, which avoids a second scan. It runs before the commit, and its result is returned. Extra columns
        in ``rows`` are also written so that the callback can use them; the table reads only its own.
        """
        extra_fields = StructType(
            [field for field in rows.schema if field.name not in self.schema.names]
        )
        schema = record(self.schema, extra_fields) if set_aside else self.schema
        with self.replacing(dropped) as version:
            writer = conform_to_schema(rows, schema).write.option(
                "maxRecordsPerFile", 0
            )
            writer.partitionBy(self.partition_by).parquet(version.path)
            for value in set(map(str, values)) - set(
                version.partitions(self.partition_by)
            ):
                (version / f"{self.partition_by}={value}").create()
            if set_aside is None:
                return None
            null_partition = (
                version / f"{self.partition_by}={self._NO_VALUE}"
            ).create()
            try:
                return set_aside(
                    self.spark.read.schema(schema).parquet(null_partition.path)
                )
            finally:
                null_partition.remove()

    @contextmanager
    def replacing(self, values: Iterable[object]) -> Iterator[Folder]:
        """Yield a new version folder. On success, commit its partitions and drop the previous ones for ``values``."""
        dropped = set(map(str, values))
        inherited = {
            value: folder
            for value, folder in self.partitions().items()
            if value not in dropped
        }
        with self._writing() as version:
            yield version
            folders = (inherited | version.partitions(self.partition_by)).values()
            version.write_text(
                self._LISTING,
                "\n".join(f"{folder.parent.name}/{folder.name}" for folder in folders),
            )

    def superseded(self) -> list[Folder]:
        current = set(self.partitions().values())
        live_versions = {self.current(), *(folder.parent for folder in current)}
        stale = []
        for version in self._versions.all():
            stale += (
                set(version.partitions(self.partition_by).values()) - current
                if version in live_versions
                else [version]
            )
        return stale

    def declare(self) -> None:
        catalog.declare_external_table(
            self.spark,
            self.name,
            self.folder.path,
            self.schema,
            partition_by=self.partition_by,
        )
        self._repoint(self.current())

    def _repoint(self, version: Folder | None) -> None:
        folders = self.partitions()
        updated_values = {
            value for value, folder in folders.items() if folder.parent == version
        }
        paths = {value: folder.path for value, folder in folders.items()}
        catalog.sync_partitions(
            self.spark, self.name, self.partition_by, paths, updated_values
        )


class AppendTable(PartitionedTable):
    """An append-only table partitioned by an extra, monotonically increasing ``batch_no`` column.

    Earlier batches are periodically compacted under their highest batch number, so reads and
    writes do not slow down as batches accumulate. Only the latest batch may be retried.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType) -> None:
        super().__init__(warehouse, name, record(schema, batch_no=LONG), "batch_no")
        self._row_schema = schema

    def rows(self) -> DataFrame:
        """Read the table without the ``batch_no`` column."""
        return self.read().drop(self.partition_by)

    def next_batch_no(self) -> int:
        """Return the next batch number, starting at 0."""
        return max(map(int, self.partitions()), default=-1) + 1

    def append(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Append ``rows`` cast to the table schema and return them as stored. A retry overwrites the earlier attempt."""
        with self.appending(batch_no) as batch_folder:
            conform_to_schema(rows, self._row_schema).write.parquet(batch_folder.path)
        return self.spark.read.schema(self._row_schema).parquet(batch_folder.path)

    @contextmanager
    def appending(self, batch_no: int) -> Iterator[Folder]:
        """Yield a new folder and commit its files as batch ``batch_no`` if the block succeeds."""
        self._merge_batches_before(batch_no)
        with self.replacing([batch_no]) as version:
            yield version / f"{self.partition_by}={batch_no}"

    def _merge_batches_before(self, batch_no: int) -> None:
        """Compact the newer half of the folders, plus each preceding one no larger than all later ones combined.

        Folder sizes grow geometrically, so each row is rewritten only a logarithmic number of times.
        """
        folders = {
            int(value): folder
            for value, folder in self.partitions().items()
            if int(value) < batch_no
        }
        if len(folders) < MAX_BATCH_FOLDERS:
            return
        batch_nos = sorted(folders)
        sizes = [folders[number].size() for number in batch_nos]
        start = len(batch_nos) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        df = (
            self.read()
            .filter(col("batch_no").between(batch_nos[start], batch_nos[-1]))
            .hint("rebalance")
        )
        self.replace_partitions(
            df.withColumn("batch_no", lit(batch_nos[-1])), dropped=batch_nos[start:]
        )
