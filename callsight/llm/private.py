"""Personal data: fixed patterns, and labels learnt from them that find further identifiers.

Emails, addresses, card and phone numbers, and keys of a known shape are seeds.
Where a seed stands as the value behind a label (``password=...``,
``token: "..."``, ``my passport is ...``), the label becomes a candidate pattern. Spark scores labels
and values in turn over the whole corpus: a label is as good as its values are,
a value as good as the other labels it appears behind. Values behind good labels
are identifiers too, whatever they look like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.store import read, stage

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = r"A-Za-z0-9._%+-"
EMAIL = rf"[{LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL_HERE, EMAIL_NEXT = re.compile(EMAIL), re.compile(rf"(?<![{LOCAL}]){EMAIL}")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Keys of a known shape: cloud access key ids, and long hexadecimal strings of digits and letters.
KEY = re.compile(r"\bAKIA[0-9A-Z]{16}\b|(?<![0-9A-Za-z])(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{16,}+(?![0-9A-Za-z])")
# A label, its separator and its value.
LABELLED = re.compile(r"""(?<![\w-])([A-Za-z][\w-]++) ?[=:] ?["']?([^\s"'<>,;]{4,}+)""")
# The same in a sentence, where a value holds a digit and ends before the full stop.
STATED = re.compile(r""" is ["']?((?=[^\s\d]*\d)[^\s"'<>,;]{3,}[^\s"'<>,;.!?)])""")
# Labels of checksums, which look like keys but are public.
CHECKSUMS = frozenset("blob checksum commit digest etag hash md5 parent rev revision sha sha-1 sha-256 sha1 sha256 sha512 tree".split())

ROUNDS = 3
MIN_SCORE = 0.5
MIN_VALUES = 3
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS = "array<struct<kind: string, start: int, end: int>>"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    at = 0
    while text.find("@", at) >= 0:
        # Right behind a match, the next one may begin in the middle of a run.
        found = EMAIL_HERE.match(text, at) if at else None
        found = found or EMAIL_NEXT.search(text, at)
        if not found:
            return
        yield "email", found.start(), found.end()
        at = found.end()


def fixed_spans(text: str) -> list[Span]:
    """Emails, addresses, cards and phones, in this order and by place within a kind."""
    spans = list(emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def last_word(text: str, end: int) -> str:
    """The label right before ``end``, lower-cased; empty if there is none."""
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_-"):
        start -= 1
    return text[start:end].lower() if text[start:start + 1].isalpha() else ""


def labelled(text: str) -> Iterator[tuple[str, int, int]]:
    """Label, start and end of every labelled value; checksums are left out."""
    if "=" in text or ":" in text:
        yield from ((label, *m.span(2)) for m in LABELLED.finditer(text) if (label := m[1].lower()) not in CHECKSUMS)
    yield from ((label, *m.span(1)) for m in STATED.finditer(text)
                if (label := last_word(text, m.start())) and label not in CHECKSUMS)


def label_end(text: str, at: int) -> int:
    """Where the label of a value that begins at ``at`` ends: before blanks, quotes and the separator."""
    while at and text[at - 1] in " =:\"'":
        at -= 1
    return at


def keys(text: str) -> Iterator[tuple[int, int]]:
    """Keys of a known shape that are not called a checksum."""
    return (m.span() for m in KEY.finditer(text) if last_word(text, label_end(text, m.start())) not in CHECKSUMS)


def labelled_values(texts: pa.Array) -> pa.Array:
    """Every labelled value with its label and whether it holds a seed."""
    out = []
    for text in texts:
        text = text.as_py() or ""
        out.append([{"label": label, "value": (value := text[start:end]), "seed": bool(KEY.search(value) or fixed_spans(value))}
                    for label, start, end in labelled(text)])
    return pa.array(out, pa.list_(pa.struct([("label", pa.string()), ("value", pa.string()), ("seed", pa.bool_())])))


def learn_labels(values: DataFrame) -> DataFrame:
    """(label): labels whose values are identifiers, from all labelled ``values`` (label, value, seed)."""
    edges = stage(values.groupBy("label", "value").agg(F.max("seed").alias("seed")), "labelled-values")
    sizes = stage(edges.groupBy("label").agg(F.count("*").alias("n"), F.count_if("seed").alias("seeds")), "label-sizes")
    labels = sizes.withColumn("label_score", F.col("seeds") / F.col("n"))
    several = edges.where("not seed").groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    shared = stage(edges.where("not seed").join(several, "value").select("label", "value"), "shared-values")
    for _ in range(ROUNDS - 1):
        # A value counts for a label as much as the best other label it appears behind.
        scored = shared.join(labels.select("label", "label_score"), "label")
        best = scored.groupBy("value").agg(F.max(F.struct("label_score", "label")).alias("best"))
        others = stage(scored.join(best, "value").where("label != best.label"), "other-labels")
        second = others.groupBy("value").agg(F.first("best.label").alias("label"), F.max("label_score").alias("score"))
        gained = (others.select("label", F.col("best.label_score").alias("score")).union(second.select("label", "score"))
                  .groupBy("label").agg(F.sum("score").alias("gained")))
        labels = stage(sizes.join(gained, "label", "left").withColumn(
            "label_score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("n")), "label-scores")
    good = labels.where((F.col("label_score") >= MIN_SCORE) & (F.col("n") >= MIN_VALUES))
    return stage(good.select("label"), "good-labels")


def private_spans_of(text: str, labels: list[str]) -> list[Span]:
    """Spans of fixed patterns by kind, then keys of a known shape and values behind ``labels``."""
    secrets = {("secret", *span) for span in keys(text)}
    if labels:
        secrets |= {("secret", start, end) for label, start, end in labelled(text) if label in labels}
    return fixed_spans(text) + sorted(secrets)


def with_good_labels(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``_good``, the labels in its text whose values are identifiers."""
    values = F.arrow_udf(labelled_values, "array<struct<label: string, value: string, seed: boolean>>")("text")
    values = stage(docs.select(F.xxhash64("text").alias("_text"), F.explode(values).alias("v")).select(
        "_text", "v.label", F.xxhash64("v.value").alias("value"), "v.seed"), "values-of-texts")
    good = stage(values.select("_text", "label").distinct().join(learn_labels(values), "label")
                 .groupBy("_text").agg(F.collect_list("label").alias("_good")), "labels-of-texts")
    return docs.withColumn("_text", F.xxhash64("text")).join(good, "_text", "left").select(*docs.columns, "_good")


def find_spans(texts: pa.Array, labels: pa.Array) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in private_spans_of(t.as_py() or "", g.as_py())]
                     for t, g in zip(texts, labels, strict=True)], pa.list_(SPAN))


def find_private(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``_spans``: kind, start and end (exclusive) in characters, by kind and start.

    A null or empty text has no spans; repeated rows each get theirs.
    """
    return with_good_labels(docs).select(*docs.columns, F.arrow_udf(find_spans, SPANS)("text", "_good").alias("_spans"))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind; of overlapping spans the first stands for all."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_texts(texts: pa.Array, labels: pa.Array) -> pa.Array:
    return pa.array([masked(t, private_spans_of(t, g.as_py())) if (t := text.as_py()) else t
                     for text, g in zip(texts, labels, strict=True)], pa.string())


def mask_private(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    return with_good_labels(docs).withColumn("text", F.arrow_udf(mask_texts, "string")("text", "_good")).drop("_good")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_private(read(spark, folder, "documents").select("doc_id", "text"))
    of = lambda kind: F.filter("_spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    fixed = F.filter("_spans", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:4]),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"))
