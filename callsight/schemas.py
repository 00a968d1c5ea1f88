"""Declared schemas of the input tables.

Reading with a declared schema keeps a job from silently changing when a file
arrives with an inferred type that differs, and lets Spark skip schema inference.
"""

from pyspark.sql import types as T

CALL_HISTORY = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("dealer_id", T.LongType()),
    T.StructField("agent", T.StringType()),
    T.StructField("call_date", T.DateType()),
    T.StructField("call_time", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("initiation", T.StringType()),
    T.StructField("disposition", T.StringType()),
    T.StructField("disposition_id", T.IntegerType()),
    T.StructField("assignment_id", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

CALL_COLUMNS = [f.name for f in CALL_HISTORY.fields]

BRAND_MODEL = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("brand", T.StringType()),
])

DISPOSITION_CODES = T.StructType([
    T.StructField("disposition_id", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("primary_disposition", T.StringType()),
])

DEALERS = T.StructType([
    T.StructField("dealer_id", T.LongType()),
    T.StructField("dealer_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("onboarded_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

DASHBOARD_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("dealer_id", T.LongType()),
    T.StructField("board", T.StringType()),
    T.StructField("report_date", T.DateType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

REPORT_CONFIG = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("dealer_id", T.LongType()),
    T.StructField("report", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("mail_to", T.ArrayType(T.StringType())),
    T.StructField("mail_cc", T.ArrayType(T.StringType())),
    T.StructField("active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

TABLES = {
    "call_history": CALL_HISTORY,
    "brand_model": BRAND_MODEL,
    "disposition_codes": DISPOSITION_CODES,
    "dealers": DEALERS,
    "dashboard_pages": DASHBOARD_PAGES,
    "report_config": REPORT_CONFIG,
}
