"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each document gets a short vector of transformed text statistics. For every
(lang, source) the minimum-covariance-determinant estimate of mean and
covariance is found by concentration steps: keep the closest three quarters of
the rows, estimate again, repeat. Documents far from their group's estimate, by
Mahalanobis distance, are rejected. Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce
from math import log1p

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.store import read, stage

SPACE = r"[ \t-\r]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_SHARE = 0.75
STEPS = 3
# Squared distance beyond which a document is an outlier: for normal data with
# four statistics, one document in a hundred thousand lies further out.
CUTOFF = 28.5
# Variance that is harmless in each statistic and is added to every estimate.
# It keeps small groups, and statistics that are zero almost everywhere, from
# rejecting ordinary texts, alike at every number of documents. For symbols it is
# the pooled variance of the groups' central rows. Where those hardly hold any, it
# is at least so large that 10 symbols per 100 words alone are no outlier.
HARMLESS_VARIANCE = {"word_length": 0.02, "symbols": log1p(10) ** 2 / CUTOFF, "dup_lines": 0.5, "repeats": 0.5}
FEATURES = list(HARMLESS_VARIANCE)
# Groups up to which their estimates, about 150 bytes each, are sent to every task.
FEW_GROUPS = 50_000


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the word, symbol, line and repetition counts of ``text``.

    A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(*keep, text.alias("_text"),
                        F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"))
    windows = F.when(F.size("_words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"),
                           i.alias("i"))))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    sorted_windows = words.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.char_length("_text") - F.char_length(F.translate("_text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"), F.sort_array(windows).alias("_windows"))
    repeated = F.filter("_windows", lambda w, i: (w["h"].eqNullSafe(F.get("_windows", i - 1)["h"])
                                                  | w["h"].eqNullSafe(F.get("_windows", i + 1)["h"])))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    return sorted_windows.select(
        *keep, "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"))


def _vectors(stats: DataFrame) -> DataFrame:
    per_100 = lambda c: 100 * F.col(c) / F.greatest("n_words", F.lit(1))
    return stats.select(
        "*", F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))).alias("word_length"),
        F.log1p(per_100("n_symbols")).alias("symbols"), F.log1p("n_dup_lines").alias("dup_lines"),
        F.log1p(per_100("n_repeat_words")).alias("repeats"))


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _harmless_variance(central: DataFrame, group: list[str]) -> dict[str, float]:
    spread = central.groupBy(*group).agg(F.var_pop("symbols").alias("v"), F.count("*").alias("n"))
    pooled = spread.agg(F.sum(F.col("v") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    return HARMLESS_VARIANCE | {"symbols": max(pooled, HARMLESS_VARIANCE["symbols"])}


def _estimates(rows: DataFrame, group: list[str], harmless: dict[str, float]) -> DataFrame:
    """Mean and lower Cholesky factor of the covariance of every group."""
    k = len(FEATURES)
    moments = rows.groupBy(*group).agg(
        *(F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)),
        *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"s{i}{j}") for i in range(k) for j in range(i + 1)))
    for j in range(k):
        moments = moments.withColumn(f"l{j}{j}", F.sqrt(F.col(f"s{j}{j}") + harmless[FEATURES[j]] - _sum(
            [F.lit(0.0)] + [F.col(f"l{j}{p}") * F.col(f"l{j}{p}") for p in range(j)])))
        if j + 1 < k:
            moments = moments.withColumns({f"l{i}{j}": (F.col(f"s{i}{j}") - _sum(
                [F.lit(0.0)] + [F.col(f"l{i}{p}") * F.col(f"l{j}{p}") for p in range(j)])) / F.col(f"l{j}{j}")
                for i in range(j + 1, k)})
    return moments.select(*group, *(f"m{i}" for i in range(k)), *(f"l{i}{j}" for i in range(k) for j in range(i + 1)))


def _distances(rows: DataFrame, estimates: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance to the group's stored estimate."""
    few = estimates.count() <= FEW_GROUPS
    wide = rows.join(F.broadcast(estimates) if few else estimates, group, "left")
    for i, feature in enumerate(FEATURES):
        off = F.col(feature) - F.col(f"m{i}") - _sum(
            [F.lit(0.0)] + [F.col(f"l{i}{j}") * F.col(f"y{j}") for j in range(i)])
        wide = wide.withColumn(f"y{i}", off / F.col(f"l{i}{i}"))
    return wide.select(*rows.columns, _sum([F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(FEATURES))]).alias("distance"))


def _closest(measured: DataFrame, group: list[str]) -> DataFrame:
    limit = measured.groupBy(*group).agg(F.percentile_approx("distance", KEEP_SHARE, 1000).alias("limit"))
    return measured.join(limit, group).where(F.col("distance") <= F.col("limit")).drop("distance", "limit")


def judge_quality(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns, the statistics, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` needs text, lang and source; a null lang or source is a group of
    its own. Documents that fail the fixed limits take no part in the
    estimates, so bulk junk cannot become a group's normal case.
    """
    group = ["_lang", "_source"]
    named = docs.withColumns({"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))})
    stats = stage(text_statistics(named, *keep, *group), "text-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = _vectors(stats).withColumn("base_failed", failed)
    good = rows.where(~F.col("base_failed")).select(*group, *FEATURES)
    medians = good.groupBy(*group).agg(*(F.percentile_approx(f, 0.5, 1000).alias(f"c_{f}") for f in FEATURES))
    start = good.join(medians, group).select(*group, *FEATURES, _sum(
        [F.pow(F.col(f) - F.col(f"c_{f}"), 2) / HARMLESS_VARIANCE[f] for f in FEATURES]).alias("distance"))
    central = stage(_closest(start, group), "central-rows")
    harmless = _harmless_variance(central, group)
    estimates = _estimates(central, group, harmless)
    for step in range(STEPS):
        estimates = stage(estimates, f"estimates-{step}")
        if step + 1 < STEPS:
            estimates = _estimates(_closest(_distances(good, estimates, group), group), group, harmless)
    inside = F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return _distances(rows, estimates, group).select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns as they were.

    Rows are written once beside their statistics, so that whole texts are neither
    measured twice nor shuffled to find them again.
    """
    whole = docs.select("text", "lang", "source", F.struct("*").alias("_whole"))
    return judge_quality(whole, "_whole").where("kept").select("_whole.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(read(spark, folder, "documents"), "doc_id")
