"""Stored dashboard pages: every capture, and the current capture per key.

Two tables partitioned by report_date: ``all`` holds each capture once (by
page_id), ``current`` the latest capture of each dealer, board and day with the
number of captures seen. A load merges only the report dates it touches, so
loading the same pages again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsight.operators.tables import merge_partitions, write_partitioned
from callsight.schemas import DASHBOARD_PAGES

KEY = ["dealer_id", "board", "report_date"]
CURRENT = T.StructType(DASHBOARD_PAGES.fields + [T.StructField("captures", T.LongType()),
                                                 T.StructField("late", T.BooleanType())])


def _latest(df: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY)
    order = w.orderBy(F.col("captured_at").desc(), F.col("page_id").desc())
    return (df.withColumn("captures", F.count(F.lit(1)).over(w))
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")
            .withColumn("late", F.to_date("captured_at") > F.col("report_date")))


def ingest_pages(spark: SparkSession, pages: DataFrame, root: str) -> None:
    all_path, current_path = f"{root}/all", f"{root}/current"
    merge_partitions(spark, pages.select(*DASHBOARD_PAGES.fieldNames()), all_path, "report_date",
                     DASHBOARD_PAGES, lambda df: df.dropDuplicates(["page_id"]))
    stored = spark.read.schema(DASHBOARD_PAGES).parquet(all_path)
    touched = pages.select("report_date").distinct()
    current = _latest(stored.join(touched, "report_date", "left_semi"))
    write_partitioned(current.select(*CURRENT.fieldNames()), current_path, "report_date")


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.schema(CURRENT).parquet(f"{root}/current")
            .select(*KEY, "page_id", "captured_at", "captures", "late"))


def read_current_pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CURRENT).parquet(f"{root}/current").select(*DASHBOARD_PAGES.fieldNames())
