"""Writing and merging stored tables.

Tables are folders of Parquet files partitioned on one column. A merge reads
only the partitions a batch touches, combines them with the batch and replaces
just those partitions. Re-running the same batch therefore leaves the table as
it was.

Replacing files is not atomic. So the new content is first written whole to a
folder beside the table (``<table>-merges``), and the table is overwritten from
there. If a job stops during the overwrite, the next merge finds that folder and
finishes the work before its own. A table has one writer at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsight.session import new_output_dir

# Markers in a merge's folder: its content is complete; a later job put it into the table.
READY, APPLIED = "_ready", "_applied"


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path`` and its path object there."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table folder exists (tables are always read with a declared schema,
    so a folder a stopped first write left empty reads as an empty table)."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``df``; others stay as they are.

    The rebalance hint lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so one busy day or dealer does not
    become one huge file written by one task.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def _overwrite(df: DataFrame, path: str, partition_col: str | None) -> None:
    if partition_col:
        write_partitioned(df, path, partition_col)
    else:
        df.write.mode("overwrite").parquet(path)


def _replace(merged: DataFrame, path: str, partition_col: str | None) -> None:
    """Put ``merged``, which may read the table itself, into the table at ``path``."""
    spark = merged.sparkSession
    folder = f"{path.rstrip('/')}-merges/{time.time_ns():020d}-{uuid.uuid4().hex}"
    merged.write.parquet(folder)
    create_marker(spark, folder, READY)
    _overwrite(spark.read.schema(merged.schema).parquet(folder), path, partition_col)
    drop_applied(spark, folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Unlike a checkpoint, this computes ``df`` only once, and what reads it can skip columns.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_marker(spark: SparkSession, folder: str, name: str) -> None:
    fs, marker = _hadoop_path(spark, f"{folder}/{name}")
    fs.create(marker).close()


def drop_applied(spark: SparkSession, folder: str) -> None:
    """Delete a folder of changes that the calling job wrote and has put in place."""
    fs, ready = _hadoop_path(spark, f"{folder}/{READY}")
    # The marker goes first: a folder that is half deleted must not count as complete.
    fs.delete(ready, False)
    fs.delete(ready.getParent(), True)


def waiting_changes(spark: SparkSession, parent: str) -> list[str]:
    """Complete folders below ``parent`` that no job has put in place, oldest first."""
    fs, path = _hadoop_path(spark, parent)
    if not fs.exists(path):
        return []
    folders = sorted(status.getPath().toString() for status in fs.listStatus(path))
    return [f for f in folders if table_exists(spark, f"{f}/{READY}") and not table_exists(spark, f"{f}/{APPLIED}")]


def finish_stopped_merges(spark: SparkSession, path: str, partition_col: str | None, schema: T.StructType) -> None:
    """Put complete merges that a stopped job left beside the table into it, oldest first."""
    for folder in waiting_changes(spark, f"{path.rstrip('/')}-merges"):
        _overwrite(spark.read.schema(schema).parquet(folder), path, partition_col)
        create_marker(spark, folder, APPLIED)


def merge_partitions(spark: SparkSession, batch: DataFrame, path: str, partition_col: str,
                     schema: T.StructType, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into the table at ``path``.

    ``combine`` turns the union of the stored rows of the touched partitions and
    the batch into the new content of those partitions. The touched partition
    values (days, never keys) are read first and filter the stored
    table, so the scan opens no other partition.
    """
    finish_stopped_merges(spark, path, partition_col, schema)
    if table_exists(spark, path):
        stored = spark.read.schema(schema).parquet(path)
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        stored = stored.where(F.col(partition_col).isin([v for v in touched if v is not None]))
        _replace(combine(stored.unionByName(batch.select(*schema.fieldNames()))), path, partition_col)
    else:
        write_partitioned(combine(batch.select(*schema.fieldNames())), path, partition_col)


def replace_table(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
                  combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into an unpartitioned table by rewriting it whole."""
    finish_stopped_merges(spark, path, None, schema)
    if table_exists(spark, path):
        stored = spark.read.schema(schema).parquet(path)
        _replace(combine(stored.unionByName(batch.select(*schema.fieldNames()))), path, None)
    else:
        combine(batch.select(*schema.fieldNames())).write.mode("overwrite").parquet(path)
