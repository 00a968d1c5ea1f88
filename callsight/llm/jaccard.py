"""N-gram Jaccard join with adaptive multi-match prefixes.

A document's set holds its distinct 5-word shingles, as 64-bit hashes in hash
order. Two sets at the similarity limit share at least ``l`` of the first
``n - need(n) + l`` shingles, for any ``l``: the longer the prefix, the more
shingles a partner must share. Cheap documents get a short prefix. Documents
whose prefix holds shingles that are common in the corpus, and so would meet
many candidates, get a long one and must share correspondingly more.

Documents that pass are grouped by the rare prefix shingles they share, and only
within a group are whole sets compared, in blocks of bounded size. Copies (equal
sets) are one class from the start and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.components import components
from callsight.llm.store import read, stage

SHINGLE = 5
PERCENT = 80
# Matches asked for, as a divisor of the set size: few for short prefixes, many for long ones.
SHORT, LONG = 5, 2
# Counters of the corpus-wide shingle sketch; 65,536 numbers, whatever the size of the corpus.
SKETCH_BITS = 16
# A counter so many times above the median holds a shingle that is common in the corpus.
COMMON_TIMES = 2
# A long prefix is used where this share of the short one is common in the corpus.
COMMON_SHARE = 0.05
# Bits, as a power of two, that tell most rows outside the candidates before they are shuffled: 2 MB.
FILTER_BITS = 24
# Sets compared at once: at most so many documents on each side.
BLOCK = 1000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF97
INVERSE = pow(BASE, -1, 1 << 64)
TABLES: dict[int, np.ndarray] = {}

# Shingles that a Python worker holds at once, beyond those of the text at hand.
HELD = 500_000

FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64; the longest table so far is kept."""
    if len(TABLES.get(base, ())) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        TABLES[base] = np.cumprod(table, dtype=np.uint64)
    return TABLES[base][:n]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word in UTF-8 bytes; words are separated by ASCII white space.

    The bytes are digits of one large number to an odd base, modulo 2**64. Two
    of its running sums give the part of a word, which is moved to the lowest
    place by the inverse power.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * powers(BASE, len(data)))))
    return mixed((sums[end] - sums[start]) * powers(INVERSE, len(data))[start] + (end - start).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle."""
    words = word_hashes(np.frombuffer((text or "").encode("utf-8", "replace").translate(FOLD), np.uint8))
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    count = len(words) - size + 1
    total = words[:count] + np.uint64(size)
    for k in range(1, size):
        total = total * MULTIPLIER + words[k:k + count]
    total = np.sort(mixed(total))
    return total[np.diff(total, prepend=~total[:1]) != 0]


def class_of(shingles: np.ndarray) -> int:
    """One signed 64-bit value for equal sets."""
    total = int(np.bitwise_xor.reduce(shingles)) * 31 + int(shingles.sum(dtype=np.uint64)) * 17 + len(shingles)
    return int(mixed(np.array([total % (1 << 64)], np.uint64)).view(np.int64)[0])


def sketch_bin(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)


def need(n: int) -> int:
    """Shingles that a set of n shares at least with any partner."""
    return -(-n * PERCENT // 100)


def matches(n: int, divisor: int) -> int:
    return 1 + n // divisor


def held_sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The shingle sets of ``texts`` in order, in lists of about HELD shingles."""
    sets, size = [], 0
    for text in texts:
        sets.append(shingle_set(text.as_py()))
        size += len(sets[-1])
        if size >= HELD:
            yield sets
            sets, size = [], 0
    if sets:
        yield sets


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, doc_id, class, n) of every document; then the partition's sketch as rows (null, null, bin, count)."""
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        classes, sizes = [], []
        for shingles in held_sets(batch.column("text")):
            classes += [class_of(s) if len(s) else None for s in shingles]
            sizes += [len(s) for s in shingles]
            counts += np.bincount(sketch_bin(np.concatenate(shingles)), minlength=len(counts))
        yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "doc_id": batch.column("doc_id"),
                                          "class": pa.array(classes, pa.int64()), "n": pa.array(sizes, pa.int64())})
    used = np.flatnonzero(counts)
    empty = pa.nulls(len(used), pa.int64())
    yield pa.RecordBatch.from_pydict({"row": empty, "doc_id": empty, "class": pa.array(used), "n": pa.array(counts[used])})


def prefix_writer(common: np.ndarray, n_buckets: int):
    """Emits each document's prefix, dealt into buckets of shingles: (bucket, long, shingles, classes)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in (sets for batch in batches for sets in held_sets(batch.column("text"))):
            prefixes: dict[bool, tuple[list, list]] = {False: ([], []), True: ([], [])}
            seen = set()
            for shingles in sets:
                n = len(shingles)
                if not n or (own := class_of(shingles)) in seen:
                    continue
                seen.add(own)
                short = shingles[:n - need(n) + matches(n, SHORT)]
                long = bool(common[sketch_bin(short)].mean() > COMMON_SHARE)
                prefix = shingles[:n - need(n) + matches(n, LONG)] if long else short
                prefixes[long][0].append(prefix)
                prefixes[long][1].append(np.full(len(prefix), own, np.int64))
            rows = {"bucket": [], "long": [], "shingles": [], "classes": []}
            for long, (shingles, classes) in prefixes.items():
                if not shingles:
                    continue
                shingles, classes = np.concatenate(shingles), np.concatenate(classes)
                bucket = (shingles % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                for part in np.split(order, cuts[1:]):
                    rows["bucket"].append(int(bucket[part[0]]))
                    rows["long"].append(long)
                    rows["shingles"].append(shingles[part].tobytes())
                    rows["classes"].append(classes[part].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows["bucket"], pa.int64()), pa.array(rows["long"], pa.bool_()),
                                              pa.array(rows["shingles"], pa.binary()), pa.array(rows["classes"], pa.binary())],
                                             names=list(rows))

    return write


def shared_shingles(bucket: pd.DataFrame) -> pd.DataFrame:
    """Prefix shingles that other documents hold too: (class, long, shingle, df).

    ``long`` is true for what two long prefixes share, false where one is short.
    """
    shingle = np.concatenate([np.frombuffer(b, np.int64) for b in bucket["shingles"]])
    own = np.concatenate([np.frombuffer(b, np.int64) for b in bucket["classes"]])
    long = np.repeat(bucket["long"].to_numpy(bool), [len(b) // 8 for b in bucket["classes"]])
    order = np.lexsort((own, shingle))
    shingle, own, long = shingle[order], own[order], long[order]
    first = np.ones(len(own), bool)
    first[1:] = (np.diff(own) != 0) | (np.diff(shingle) != 0)
    shingle, own, long = shingle[first], own[first], long[first]
    group = np.cumsum(np.diff(shingle, prepend=~shingle[:1]) != 0) - 1
    df, df_long = np.bincount(group)[group], np.bincount(group, weights=long)[group].astype(np.int64)
    with_short = (df > 1) & (~long | (df > df_long))
    with_long = long & (df_long > 1)
    return pd.DataFrame({"class": np.concatenate((own[with_short], own[with_long])),
                         "long": np.repeat([False, True], [with_short.sum(), with_long.sum()]),
                         "shingle": np.concatenate((shingle[with_short], shingle[with_long])),
                         "df": np.concatenate((df[with_short], df_long[with_long]))})


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the position of the first set that it is connected with by links."""
    sizes = np.array([len(s) for s in sets])
    shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), np.float32)
    often = np.bincount(column, minlength=len(shingles)) > 1
    column, owner = (np.cumsum(often) - 1)[column[often[column]]], owner[often[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    similar = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, True)
    labels = np.arange(len(sets))
    while True:
        new = np.where(similar, labels[None, :], len(sets)).min(axis=1)
        if (new == labels).all():
            return labels
        labels = new


def compare(block: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) between classes that keep every connection within each group of the block."""
    found = []
    classes = block["class"].to_numpy()
    for rows in block.groupby("group").indices.values():
        if len(rows) > 1:
            label = linked([np.frombuffer(block["shingles"].iat[i], np.uint64) for i in rows])
            own = classes[rows]
            moved = label != np.arange(len(rows))
            found.append(np.stack((own[moved], own[label[moved]]), axis=1))
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def mark_candidates(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` plus ``_maybe``: true where ``key`` is a ``row`` of ``wanted``, and for few others.

    It spares most rows a shuffle, but a join must still follow. The marks that
    every task gets have a fixed size, at most 2**(FILTER_BITS - 6) words; with very
    many wanted rows, fewer others are told apart.
    """
    place = lambda k: F.pmod(F.col(k), F.lit(1 << FILTER_BITS))
    word = lambda k: F.shiftright(place(k), 6)
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), place(k).bitwiseAND(63).cast("int"))
    marks = wanted.groupBy(word("row").alias("_word")).agg(F.bit_or(bit("row")).alias("_bits"))
    found = F.coalesce(F.col("_bits").bitwiseAND(bit(key)) != 0, F.lit(False))
    return rows.withColumn("_word", word(key)).join(F.broadcast(marks), "_word", "left").select(*rows.columns, found.alias("_maybe"))


def set_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([shingle_set(t.as_py()).tobytes() for t in texts], pa.binary())


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def candidate_groups(texts: DataFrame, classes: DataFrame, common: np.ndarray) -> DataFrame:
    """(class, group): classes that may be linked are in the same group."""
    n_buckets = 4 * max(2, texts.rdd.getNumPartitions())
    prefixes = texts.select("text").mapInArrow(
        prefix_writer(common, n_buckets), "bucket long, long boolean, shingles binary, classes binary")
    shared = prefixes.groupBy("bucket").applyInPandas(shared_shingles, "class long, long boolean, shingle long, df long")
    partner = F.ceil(F.col("n") * PERCENT / 100)
    asked = 1 + F.floor(partner / F.when(F.col("long"), LONG).otherwise(SHORT))
    # Of c shared shingles, of which a partner holds ``asked``, one of the c - asked + 1 rarest is the partner's too.
    rare = (shared.groupBy("class", "long").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("s"))
            .join(classes, "class").where(F.size("s") >= asked)
            .select("class", "long", F.explode(F.slice("s", F.lit(1), (F.size("s") - asked + 1).cast("int"))).alias("s")))
    lists = stage(rare.select("class", "long", "s.shingle"), "rare-shingles")
    hubs = lists.groupBy("long", "shingle").agg(F.min("class").alias("hub"))
    edges = lists.join(hubs, ["long", "shingle"]).select(F.col("class").alias("a"), F.col("hub").alias("b"))
    return components(edges).select(F.col("node").alias("class"), F.col("component").alias("group"))


def compare_groups(texts: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between classes. Large groups are compared in pairs of parts, small ones share a block."""
    sizes = groups.groupBy("group").agg(F.count("*").alias("members"))
    total = sizes.where(F.col("members") <= BLOCK).agg(F.sum("members")).first()[0] or 0
    parts = F.ceil(F.col("members") / (BLOCK // 2)).cast("int")
    part = F.pmod(F.col("class"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.xxhash64(
        F.col("group"), F.least(part, other), F.greatest(part, other)))
    packed = F.array(F.pmod(F.xxhash64("group"), F.lit(1 + total // BLOCK)))
    placed = groups.join(sizes, "group").select(
        "class", "group", F.when(F.col("members") <= BLOCK, packed).otherwise(pairs).alias("blocks"))
    wanted = stage(placed.join(classes, "class").select("row", "class", "group", "blocks"), "compared-classes")
    sets = mark_candidates(texts, "row", wanted).where("_maybe").join(wanted, "row").select(
        "class", "group", "blocks", F.arrow_udf(set_bytes, "binary")("text").alias("shingles"))
    once = sets.dropDuplicates(["class"])
    return (once.select("class", "group", "shingles", F.explode("blocks").alias("block"))
            .groupBy("block").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_shingles, component, component_id) for every row of ``docs`` (doc_id: long, text).

    component_id is the smallest doc_id that links lead to. A null, empty or
    wordless text has an empty set and is its own component. Repeated rows and
    equal texts are linked; a null doc_id never names a component that has
    another. Other columns are ignored.
    """
    texts = docs.select(row_key().alias("row"), "doc_id", "text")
    measured = stage(texts.mapInArrow(measure, "row long, doc_id long, class long, n long"), "measured")
    rows = measured.where("row is not null")
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    for r in measured.where("row is null").groupBy("class").agg(F.sum("n").alias("n")).collect():
        counts[r["class"]] = r["n"]
    classes = stage(rows.where("class is not null").groupBy("class").agg(
        F.min("n").alias("n"), F.min("row").alias("row"), F.min("doc_id").alias("first_doc")), "classes")
    groups = stage(candidate_groups(texts, classes.select("class", "n"), counts > COMMON_TIMES * (1 + np.median(counts))), "groups")
    links = compare_groups(texts.select("row", "text"), classes.select("class", "row"), groups)
    members = components(links).withColumnsRenamed({"node": "class"})
    named = classes.join(members, "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    label = stage(named.join(first, "component").select("class", "component", "component_id"), "components")
    return rows.join(label, "class", "left").select(
        "row", "doc_id", F.col("n").alias("n_shingles"), "component", F.when(F.col("class").isNull(), F.col("doc_id"))
        .otherwise(F.col("component_id")).alias("component_id"))


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """One row of each component, that of the smallest doc_id, with its columns as they were.

    Rows without words are no copies of each other and all stay.
    """
    found = near_duplicates(docs).where("n_shingles > 0").groupBy("component", "row", "doc_id").agg(F.count("*").alias("n"))
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    chosen = found.groupBy("component").agg(first.alias("first"))
    # Rows that go, and chosen ones that occur several times, of which one stays.
    touched = stage(found.join(chosen, "component").where("row != first or n > 1")
                    .select("row", (F.col("row") == F.col("first")).alias("stays")), "copies")
    keyed = mark_candidates(docs.select(F.struct("*").alias("_whole"), row_key().alias("_row")), "_row", touched)
    doubtful = keyed.where("_maybe").join(touched.withColumnRenamed("row", "_row"), "_row", "left")
    again = doubtful.where("stays").dropDuplicates(["_row"])
    return reduce(DataFrame.union, [part.select("_whole.*") for part in (
        keyed.where("not _maybe"), doubtful.where("stays is null"), again)])


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and its component of near copies."""
    return near_duplicates(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
