"""URL filtering: a short list of reviewed rules, and association rules mined from labels.

The reviewed rules decide the urls they fit. For all others, FP-growth mines
from labelled urls which combinations of url words go with bad pages. Rules that
are frequent and confident enough judge the urls: each rule is filed under its
rarest word, so a url only meets rules that share that word with it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.store import read, stage

# (verdict, host, path): fits the host and its subdomains where the path starts so.
REVIEWED = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
            ("block", "net", "/es/"), ("block", "net", "/fr/")]
BLOCKED = "=block"
MIN_SUPPORT = 0.002
MIN_URLS = 20
MIN_CONFIDENCE = 0.8
# A word in more than this share of the labelled urls says nothing about one of them.
COMMON_WORD = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def reviewed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (verdict, rule) of the longest fitting rule, or null."""
    found = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
                       ).otherwise(found)
    return found


def url_words(host: Column, path: Column) -> Column:
    """Distinct words of a url; those of the host are marked, as they name a site."""
    words = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.concat(F.transform(words(host), lambda w: F.concat(F.lit("host:"), w)), words(path)))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (key, words, confidence) for blocked urls from ``labelled`` (words, blocked).

    Words that occur together in a share of ``min_support`` of the urls, and in
    MIN_URLS at least, can give a rule. So there are at most (words in a url) /
    min_support frequent words, whatever the number of urls.
    """
    spark = labelled.sparkSession
    labelled = stage(labelled.select("words", "blocked"), "labelled-urls")
    total = labelled.count()
    if not total:
        return spark.createDataFrame([], "key string, words array<string>, confidence double")
    min_support = min(1.0, max(min_support, MIN_URLS / total))
    frequency = labelled.select(F.explode("words").alias("word")).groupBy("word").count()
    frequent = frequency.where((F.col("count") >= min_support * total) & (F.col("count") <= COMMON_WORD * total))
    known = stage(frequent, "url-words")
    kept = known.agg(F.collect_set("word").alias("known"))
    baskets = (labelled.join(F.broadcast(kept))
               .select(F.concat(F.array_intersect("words", "known"),
                                F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array())).alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.array_contains("consequent", BLOCKED))
             .select(F.array_sort("antecedent").alias("words"), "confidence"))
    rarest = (rules.select("words", "confidence", F.explode("words").alias("word")).join(known, "word")
              .groupBy("words", "confidence").agg(F.min_by("word", F.struct("count", "word")).alias("key")))
    return rarest.select("key", "words", "confidence")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]], *keep: str) -> DataFrame:
    """``keep`` columns, host, path, rule and verdict for every row of ``pages`` (url).

    ``labelled`` has (url, blocked); rows with a null in either say nothing.
    A null url has an empty host and path and is allowed; repeated urls get the
    same verdict; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select(*keep, host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", reviewed_rule(F.col("host"), F.col("path"), rules))
    words = url_words(F.col("host"), F.col("path"))
    examples = labelled.where("url is not null and blocked is not null").select(url_words(host, path).alias("words"), "blocked")
    mined = stage(mine_rules(examples), "url-rules").withColumnRenamed("words", "rule_words")
    sites = parts.where("found is null").select("host", "path").distinct().withColumn("words", words)
    hits = (sites.withColumn("key", F.explode("words")).join(mined, "key")
            .where(F.size(F.array_except("rule_words", "words")) == 0)
            .groupBy("host", "path").agg(F.max("confidence").alias("confidence")))
    return parts.join(hits, ["host", "path"], "left").select(
        *keep, "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "confidence")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url; pages labelled as poor or toxic are the bad examples."""
    pages, labels = read(spark, folder, "pages"), read(spark, folder, "labels")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", bad.alias("blocked"))
    return judge_urls(pages, labelled, REVIEWED, "page_id")
