"""Cleaning a corpus in five steps, each written before the next one reads it.

Every step takes (spark, docs, folder), where ``folder`` holds the tables
``documents`` and ``benchmark``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.decontaminate import remove_leaks
from callsight.llm.jaccard import keep_one_copy
from callsight.llm.pieces import piece_ids, read_model
from callsight.llm.private import mask_private
from callsight.llm.quality import keep_good
from callsight.llm.store import read, stage


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_copy(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _measured(remove_leaks(docs, read(spark, folder, "benchmark")))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _measured(mask_private(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of the documents."""
    return piece_ids(docs, read_model())


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [("quality rules", quality), ("near copies", near_copies), ("benchmark leaks", benchmark_leaks),
          ("personal data", personal_data), ("encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the documents under ``folder``."""
    docs = read(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
