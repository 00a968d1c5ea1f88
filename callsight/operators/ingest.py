"""Loading call records into stored tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsight.operators.calls import current_calls, distinct_calls
from callsight.operators.tables import READY, create_marker, merge_partitions, replace_table, waiting_changes
from callsight.schemas import CALL_COLUMNS, CALL_HISTORY

QUARANTINE = T.StructType(CALL_HISTORY.fields + [T.StructField("reason", T.StringType())])
# Ending of the folders that hold a whole current-state table.
SNAPSHOT = "snapshot"


def validate_calls(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered records into good rows and bad rows with a reason."""
    reason = (F.when(F.col("dealer_id").isNull() | F.col("call_date").isNull(), F.lit("missing_key"))
              .when(F.col("call_id").isNull(), F.lit("null_call_id")))
    tagged = raw.select(*CALL_COLUMNS).withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def ingest_calls(spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load a delivery: good rows merged into the date-partitioned call table with
    exact repeats collapsed, bad rows into the quarantine table. Loading the same
    delivery again changes nothing."""
    good, bad = validate_calls(raw)
    merge_partitions(spark, good, table_path, "call_date", CALL_HISTORY, distinct_calls)
    replace_table(spark, bad, quarantine_path, QUARANTINE, lambda df: df.dropDuplicates())


def upsert_calls(spark: SparkSession, changes: DataFrame, table_path: str) -> None:
    """Merge record versions into the current-state table keyed by call_id.

    A batch is only added beside what is stored, whatever the size of the table;
    readers take the newest version of each call. So arrival order does not
    matter, and merging a batch twice leaves the state unchanged.
    ``compact_calls`` keeps reading cheap. A table has one writer at a time.
    """
    _add_folder(spark, current_calls(changes), table_path, "changes")


def compact_calls(spark: SparkSession, table_path: str) -> None:
    """Write the table's current state as one snapshot, from which reading then starts."""
    _add_folder(spark, read_current_calls(spark, table_path), table_path, SNAPSHOT)


def _add_folder(spark: SparkSession, calls: DataFrame, table_path: str, kind: str) -> None:
    folder = f"{table_path.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex}-{kind}"
    calls.write.parquet(folder)
    create_marker(spark, folder, READY)


def _folders(spark: SparkSession, table_path: str) -> tuple[list[str], list[str]]:
    """Complete folders that a snapshot replaced, and those that make up the table."""
    folders = waiting_changes(spark, table_path)
    newest = max((i for i, folder in enumerate(folders) if folder.endswith(SNAPSHOT)), default=0)
    return folders[:newest], folders[newest:]


def superseded_folders(spark: SparkSession, table_path: str) -> list[str]:
    """Folders that a snapshot has replaced; they may be deleted once no job reads them any more."""
    return _folders(spark, table_path)[0]


def read_current_calls(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per call_id, its latest version."""
    folders = _folders(spark, table_path)[1]
    if not folders:
        return spark.createDataFrame([], CALL_HISTORY)
    calls = spark.read.schema(CALL_HISTORY).parquet(*folders)
    return calls if len(folders) == 1 else current_calls(calls)
