"""Tables that a job writes for itself between two of its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsight.session import new_output_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared working folder and read it back.

    Later steps then start from files that every executor can read again, so a
    lost executor costs only its running tasks, and expensive columns are not
    computed twice. The folder belongs to the session's checkpoint area and is
    left for whoever clears that area.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
