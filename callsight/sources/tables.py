"""Reading the input tables from files.

Each table is a Parquet dataset (a file or a folder of files, possibly
partitioned) named after the table under one base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsight import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "call_history")


def read_brands(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "brand_model")


def read_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dashboard_pages")


def read_config(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_config")


def read_dealers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dealers")


def read_codes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "disposition_codes")
