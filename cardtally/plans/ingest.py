"""Jobs that ingest transactions from a Parquet extract or from delivered CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc

from cardtally import schemas
from cardtally.functions.money import total
from cardtally.operators import deliveries
from cardtally.operators.bronze import validate_raw
from cardtally.operators.shaping import create_local_df
from cardtally.plans.layers import StoredLayers
from cardtally.schemas import LONG, STRING, TOTAL, record
from cardtally.scratch import checkpoint, new_folder
from cardtally.sources import csv_files
from cardtally.sources.files import Folder
from cardtally.sources.inputs import read_input, read_verified_input
from cardtally.sources.quarantine import write_with_quarantine
from cardtally.sources.tables import AppendTable, SnapshotTable, Warehouse

JOBS = (
    "ingest_bronze",
    "ingest_csv_files",
    "append_deliveries",
    "csv_raw_scan",
    "csv_type_inference",
    "csv_inspection",
)

DELIVERY_LOG = record(
    file_id=LONG,
    load_status=STRING,
    first_file_id=LONG,
    appended_cnt=LONG,
    rejected_cnt=LONG,
    amount_total=TOTAL,
    fingerprint=STRING,
)


def land_csv_files(spark: SparkSession, data_dir: str) -> Folder:
    """Rebuild the delivered files from ``txn_csv_lines`` in a new landing folder."""
    return csv_files.land_lines(
        read_input(spark, data_dir, "txn_csv_lines"), new_folder(spark, "landing")
    )


def ingest_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the bronze table, partitioned by month, with the typed rows of the extract.

    Dates that are not valid yyyy-MM-dd become null, and trailing spaces are trimmed from descriptions. Rows
    whose id, description or customer key exceeds the column length are quarantined rather than truncated.
    """
    tables = StoredLayers(warehouse or Warehouse.scratch(spark))
    tables.store_bronze(validate_raw(read_verified_input(spark, data_dir, "raw_txns")))
    return tables.bronze_rows()


def ingest_csv_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite a bronze table with the rows of all delivered CSV files, read through an external table.

    Headers differ between senders, so fields are mapped by position. Lines that do not have six fields,
    or that contain an overlong value, are quarantined with their file id.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landing = land_csv_files(spark, data_dir)
    records = csv_files.register_external_csv_table(
        spark, f"{warehouse.namespace}.delivered_csv", landing.path
    )
    bronze = SnapshotTable(warehouse, "delivered_bronze_txns", schemas.DELIVERED_BRONZE)
    quarantine = SnapshotTable(
        warehouse, "delivered_bronze_quarantine", schemas.REJECTED_LINE
    )
    write_with_quarantine(
        deliveries.validate_records(records), bronze.replacing(), quarantine.replacing()
    )
    return bronze.read()


class DeliveryLoader:
    """Incrementally appends landed files to a bronze table, deduplicating files by their data lines.

    Each run takes the next batch number from the log and writes its data first, then its log entries. If it
    fails before writing the log, the next run reuses the batch number and overwrites the partial output.
    """

    def __init__(self, warehouse: Warehouse, landing: Folder) -> None:
        self.bronze = AppendTable(
            warehouse, "appended_bronze_txns", schemas.DELIVERED_BRONZE
        )
        self.quarantine = AppendTable(
            warehouse, "appended_bronze_quarantine", schemas.REJECTED_LINE
        )
        self.log = AppendTable(warehouse, "delivery_log", DELIVERY_LOG)
        self._spark = warehouse.spark
        self._landing = landing

    def run(self, file_ids: Sequence[int] | None = None) -> None:
        """Load ``file_ids`` (all landed files by default), skipping files already in the log."""
        candidate_ids = (
            csv_files.list_landed_file_ids(self._landing)
            if file_ids is None
            else file_ids
        )
        processed = self.log.rows()
        batch_no = self.log.next_batch_no()
        new_ids = _collect_file_ids(
            self._files(candidate_ids).join(processed, "file_id", "left_anti")
        )
        if not new_ids:
            return

        lines = csv_files.read_landed_lines(self._landing, new_ids)
        new_files = checkpoint(
            deliveries.flag_duplicate_files(
                deliveries.compute_file_fingerprints(self._files(new_ids), lines),
                processed,
            )
        )
        ids_to_load = _collect_file_ids(
            new_files.filter(col("load_status") == "loaded")
        )
        records = csv_files.drop_headers_and_blanks(
            csv_files.read_landed_lines(self._landing, ids_to_load)
        )
        validated = deliveries.validate_records(records)
        write_with_quarantine(
            validated,
            self.bronze.appending(batch_no),
            self.quarantine.appending(batch_no),
        )

        stored = self.bronze.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        batch_by_file = stored.filter(col("batch_no") == batch_no).groupBy("file_id")
        file_stats = batch_by_file.agg(
            count_if(col("reject_reason").isNull()).alias("appended_cnt"),
            count("reject_reason").alias("rejected_cnt"),
            total("txn_amt").alias("amount_total"),
        )
        self.log.append(
            new_files.join(file_stats, "file_id", "left").fillna(0), batch_no
        )

    def _files(self, file_ids: Sequence[int]) -> DataFrame:
        return create_local_df(
            self._spark, [(file_id,) for file_id in file_ids], record(file_id=LONG)
        )


def _collect_file_ids(files: DataFrame) -> list[int]:
    return [row.file_id for row in files.select("file_id").collect()]


def append_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    runs: int = 2,
) -> DataFrame:
    """Append the delivered files to a bronze table over several runs, and return the delivery log.

    A file that duplicates an earlier one, ignoring the header, is logged as 'resent' and skipped.
    Runs are idempotent, so repeating or restarting one does not append duplicates.
    """
    landing = land_csv_files(spark, data_dir)
    loader = DeliveryLoader(warehouse or Warehouse.scratch(spark), landing)
    for file_ids in csv_files.split_into_deliveries(
        csv_files.list_landed_file_ids(landing), runs
    ):
        loader.run(file_ids)
    return loader.log.rows().drop("fingerprint")


def csv_raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six fields of every non-blank CSV line as raw strings, including headers."""
    raw_df = csv_files.scan_csv_raw(spark, land_csv_files(spark, data_dir).path)
    return raw_df.to(
        record(
            file_id=LONG,
            **{name: STRING for name in raw_df.columns if name != "file_id"},
        )
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field names, inferred types and counts per delivered file to detect schema drift before loading.

    A field is a 'date', 'integer' or 'decimal' if all its values match that type, and otherwise a 'string'.
    """
    return deliveries.infer_field_types(read_input(spark, data_dir, "txn_csv_lines"))


def inspect_csv(
    spark: SparkSession, path: str, records: int = 5, amounts: int = 20
) -> DataFrame:
    """Profile the CSV files under ``path`` without ingesting them or declaring a schema.

    Prints the first ``records`` rows and the top ``amounts`` values of the fourth field. Returns each field's name,
    narrowest type, counts of nulls, dates and numbers, and longest and maximum value for column sizing.
    """
    profile, df = csv_files.scan_csv_inferred(spark, path)
    df.show(records, truncate=False)
    amounts_df = df.toDF(*schemas.RAW_TXN.names).selectExpr(
        "try_cast(string(txn_amt) AS double) AS amount"
    )
    amounts_df.dropna().orderBy(desc("amount")).show(amounts)
    return profile


def csv_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered files and profile them as one source: counts, inferred types, sizes and largest amounts."""
    return inspect_csv(spark, land_csv_files(spark, data_dir).path)
