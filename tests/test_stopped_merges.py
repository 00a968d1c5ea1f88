"""A merge that stops while it replaces files loses no rows."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import types as T

from callsight.operators import tables

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.IntegerType())])


@pytest.mark.parametrize("partition_col", ["day", None])
def test_next_merge_finishes_a_stopped_one(spark, tmp_path, monkeypatch, partition_col):
    path = str(tmp_path / "table")

    def merge(*rows):
        batch = spark.createDataFrame(rows, SCHEMA)
        if partition_col:
            tables.merge_partitions(spark, batch, path, partition_col, SCHEMA, lambda df: df.distinct())
        else:
            tables.replace_table(spark, batch, path, SCHEMA, lambda df: df.distinct())

    def stop(df, path, partition_col):
        # Made up for the test: the old files are gone and the new ones are not there yet.
        shutil.rmtree(f"{path}/day=1" if partition_col else path)
        (tmp_path / "table").mkdir(exist_ok=True)
        raise RuntimeError("stopped")

    merge((1, 1), (2, 2))
    with monkeypatch.context() as patched:
        patched.setattr(tables, "_overwrite", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge((3, 1))
    merge((4, 2))
    merge((5, 1))
    stored = spark.read.schema(SCHEMA).parquet(path)
    assert sorted(map(tuple, stored.collect())) == [(1, 1), (2, 2), (3, 1), (4, 2), (5, 1)]
