"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores each distinct payload once, keyed by its
SHA-256 digest. ``headers`` stores every record's exact header bytes and payload digest. Joining them reconstructs
the records byte for byte.

Payloads are bucketed by digest, so reading them needs no shuffle. To avoid skew, records with a heavily duplicated
payload are salted (the ``lane`` column), and the payload is replicated for each additional salt value.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    least,
    length,
    lit,
    pmod,
    raise_error,
    sha2,
    struct,
    when,
    xxhash64,
)

from cardtally.llm.warc_records import (
    build_revisit_header,
    warc_field,
    serialise_record,
)
from cardtally.operators.joins import skew_join
from cardtally.sources.files import Folder

RECORDS_PER_SALT = 128
MIN_REVISIT_BYTES = 100

_PAYLOADS_SCHEMA = (
    "digest string, payload binary, lanes long, first_id long, first_uri string"
)
_HEADERS_SCHEMA = "record_id long, header binary, digest string, lane long"
# Prefix of the completion marker file, whose name also records the archive's bucket count.
_FINISHED = "_BUCKETS_"


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive stored in the directory ``path``."""

    spark: SparkSession
    path: str

    def write(self, records: DataFrame) -> None:
        """Write ``records`` (``record_id``, ``header``, ``payload``), using one bucket per shuffle partition.

        The directory must be new or empty. Payloads with the same digest are compared byte for byte before
        deduplication. Null headers and payloads are treated as empty, and nothing is truncated. Duplicate records
        and records with a null id are kept; other columns are ignored.
        """
        if self._folder.names():
            raise FileExistsError(f"{self.path} is not empty")
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        header, payload = (
            coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")
        )
        records = records.select(col("record_id").cast("long"), header, payload)
        records = records.withColumn("digest", sha2("payload", 256))

        with self._table_name() as table:
            writer = _deduplicate_payloads(records, num_buckets).write.bucketBy(
                num_buckets, "digest"
            )
            writer.saveAsTable(
                table, "parquet", path=self._table_path("payloads"), compression="zstd"
            )
        payloads = self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(
            self._table_path("payloads")
        )
        hot_digests = payloads.filter("lanes > 1").select("digest", "lanes")
        headers = skew_join(records.drop("payload"), hot_digests, "digest", how="left")
        salt = pmod(xxhash64("record_id", "header"), coalesce("lanes", lit(1))).alias(
            "lane"
        )
        headers.select("record_id", "header", "digest", salt).write.parquet(
            self._table_path("headers"), compression="zstd"
        )
        self._folder.mark(f"{_FINISHED}{num_buckets}")

    def original_records(self) -> DataFrame:
        """Every ``record_id`` with its ``record`` as it was stored. A missing or altered payload raises."""
        return self._joined().select(
            "record_id", serialise_record(col("header"), col("payload")).alias("record")
        )

    def deduplicated_records(self, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
        """Return the records for export, replacing duplicate responses with revisit records.

        Among responses with identical payloads of at least ``min_bytes``, those with the minimum id (nulls last) are
        kept, and the rest refer to them. Returns ``record_id``, ``refers_to`` (an id, or null if not a revisit), the
        ``record``, its ``header``, and the full ``payload`` with its verified ``digest``, even for a revisit.
        """
        header = col("header")
        payload = col("payload")
        is_duplicate = (
            _is_response(header)
            & (length(payload) >= min_bytes)
            & ~expr("record_id <=> first_id")
        )
        with_refs = self._joined().withColumn(
            "refers_to", when(is_duplicate, col("first_id"))
        )
        is_original = col("refers_to").isNull()
        revisit_header = build_revisit_header(header, col("first_uri"), col("digest"))
        rewritten = with_refs.withColumn(
            "header", when(is_original, header).otherwise(revisit_header)
        )
        record = serialise_record(
            header, when(is_original, payload).otherwise(lit(b""))
        )
        return rewritten.select(
            "record_id",
            "refers_to",
            record.alias("record"),
            "header",
            "payload",
            "digest",
        )

    def _joined(self) -> DataFrame:
        payloads = self._bucketed_payloads()
        headers = self.spark.read.schema(_HEADERS_SCHEMA).parquet(
            self._table_path("headers")
        )
        replicas = payloads.filter("lanes > 1").withColumn(
            "lane", explode(expr("sequence(1, lanes - 1)"))
        )
        unsalted = headers.filter("lane = 0").join(
            payloads.hint("merge"), "digest", "left"
        )
        salted = headers.filter("lane > 0").join(
            replicas.hint("merge"), ["digest", "lane"], "left"
        )
        payload = _value_or_raise(
            col("payload"),
            sha2("payload", 256) == col("digest"),
            "missing or altered payload",
        )
        return unsalted.unionByName(salted).withColumn("payload", payload)

    def _bucketed_payloads(self) -> DataFrame:
        markers = [name for name in self._folder.names() if name.startswith(_FINISHED)]
        if not markers:
            raise FileNotFoundError(f"{self.path} holds no complete archive")
        location = (
            self._table_path("payloads").replace("\\", "\\\\").replace("'", "\\'")
        )
        bucketing = f"CLUSTERED BY (digest) INTO {int(markers[0].removeprefix(_FINISHED))} BUCKETS"
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_PAYLOADS_SCHEMA}) USING parquet {bucketing} LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. Dropping an external table does not delete its files.
        """
        name = f"warc_payloads_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _table_path(self, table: str) -> str:
        return (self._folder / table).path

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path).qualified()


def _deduplicate_payloads(records: DataFrame, max_salts: int) -> DataFrame:
    """Return one row per digest. Map-side aggregation prevents heavily duplicated payloads from skewing the shuffle."""
    header = col("header")
    record_ref = struct(
        isnull("record_id"),
        "record_id",
        warc_field(header, "WARC-Record-ID").alias("uri"),
    )
    aggregated = records.groupBy("digest").agg(
        F.min("payload").alias("payload"),
        (F.min("payload") == F.max("payload")).alias("all_equal"),
        least(ceil(count("*") / RECORDS_PER_SALT), lit(max_salts)).alias("lanes"),
        F.min(when(_is_response(header), record_ref)).alias("first"),
    )
    payload = _value_or_raise(
        col("payload"), col("all_equal"), "different payloads with the digest"
    )
    first_response_columns = col("first.record_id").alias("first_id"), col(
        "first.uri"
    ).alias("first_uri")
    return aggregated.select(
        "digest", payload.alias("payload"), "lanes", *first_response_columns
    )


def _is_response(header: Column) -> Column:
    return warc_field(header, "WARC-Type") == "response"


def _value_or_raise(value: Column, condition: Column, message: str) -> Column:
    return when(condition, value).otherwise(
        raise_error(concat(lit(f"{message} "), "digest"))
    )
