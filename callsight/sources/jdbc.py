"""Reading the call table and brand list from an operational database.

Reads go through Spark's JDBC source in parallel slices on a numeric column.
Spark's slicing gives the first slice ``col < b1 OR col IS NULL`` and the last
``col >= bn``, so every stored row — NULL slice value included — is read by
exactly one task whatever the bounds. Column names come from the table's
metadata; ``customSchema`` pins the types to the declared schema so a driver's
type mapping cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight import schemas

# JDBC column types matching the declared schemas (DDL for ``customSchema``).
CALLS_DDL = ("call_id BIGINT, dealer_id BIGINT, agent STRING, call_date DATE, call_time STRING, "
             "model STRING, initiation STRING, disposition STRING, disposition_id INT, "
             "assignment_id BIGINT, updated_at TIMESTAMP_NTZ")
BRANDS_DDL = "model STRING, brand STRING"


def slice_bounds(spark: SparkSession, url: str, table: str, column: str,
                 properties: dict) -> tuple[int, int]:
    """Smallest and largest value of the slice column (one small query)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    lo, hi = spark.read.jdbc(url, query, properties=properties).first()
    return (int(lo) if lo is not None else 0), (int(hi) if hi is not None else 0)


def read_sliced(spark: SparkSession, url: str, table: str, column: str, slices: int,
                properties: dict, custom_schema: str | None = None) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range slices on ``column``."""
    props = dict(properties)
    if custom_schema:
        props["customSchema"] = custom_schema
    lo, hi = slice_bounds(spark, url, table, column, properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, slices), properties=props)


def calls_from_database(spark: SparkSession, url: str, properties: dict, slices: int = 16,
                        calls_table: str = "call_history",
                        brands_table: str = "brand_model") -> tuple[DataFrame, DataFrame]:
    """The call table (sliced on call_id) and the brand list, with the declared column order."""
    calls = read_sliced(spark, url, calls_table, "call_id", slices, properties, CALLS_DDL)
    brands = spark.read.jdbc(url, brands_table, properties={**properties, "customSchema": BRANDS_DDL})
    return (calls.select(*[F.col(c) for c in schemas.CALL_COLUMNS]),
            brands.select("model", "brand"))
