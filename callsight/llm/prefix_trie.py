"""The trie of conversation prefixes, found by truncation peeling.

A node stands for the conversations that begin with the same turns. Each task
descends from the greatest depth of its conversations: those that end at a depth
join the nodes left over from below, equal ones merge, their figures add up,
the last turn is stripped and the rest regroups one turn higher. Spark then
merges the nodes that several tasks found.

A first descent finds all nodes with their members. What belongs to a whole
subtree must count every node below once, however many tasks hold copies of it.
So each node names one conversation as its owner, and a second descent starts
from the owned nodes. The number of Spark stages does not depend on the depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.llm.store import stage

# Bytes of a node's key, a hash chain over the turns from the first one.
KEY = 16
ROOT = bytes(KEY)
NOTHING = sha256(b"").hexdigest()

NODE = "key binary, parent binary, depth int, chars int, owner binary, conv_id bigint, n_convs bigint, n_ended bigint"
BELOW = "key binary, saved_tokens bigint, n_leaves bigint, n_children bigint"


def chain_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``path``, the keys of all nodes that a conversation passes, and ``last``, the key of its end."""
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            key, path = ROOT, []
            for turn in turns:
                key = blake2b(key + turn, digest_size=KEY).digest()
                path.append(key)
            paths.append(b"".join(path))
        yield pa.record_batch([batch.column("conv_id"), batch.column("chars"), pa.array(paths, pa.binary()),
                               pa.array([p[-KEY:] or ROOT for p in paths], pa.binary())], ["conv_id", "chars", "path", "last"])


def descend(paths: list[bytes], least: np.ndarray, rows: np.ndarray, depths: np.ndarray,
            figures: np.ndarray) -> Iterator[tuple]:
    """Nodes of a batch of paths, level by level from the greatest depth up to the root.

    Row ``i`` of ``figures`` enters at depth ``depths[i]`` of path ``rows[i]``. Each
    level holds for its nodes: depth, one path, keys, the smallest of ``least`` and
    the sums of all figures at or below the node, of those that entered right at
    it, and of those that entered one turn below.
    """
    lengths = np.array([len(p) // KEY for p in paths], np.int64)
    starts = np.cumsum(lengths) - lengths
    keys = np.frombuffer(b"".join(paths), f"S{KEY}")
    order = np.argsort(-depths, kind="stable")
    rows, depths, figures = rows[order], depths[order], figures[order]
    at, low, total, entered = rows[:0], least[:0], figures[:0], figures[:0]
    for depth in range(int(depths[0]) if len(depths) else -1, -1, -1):
        new = slice(np.searchsorted(-depths, -depth), np.searchsorted(-depths, -depth, "right"))
        below = np.concatenate((entered, np.zeros_like(figures[new])))
        entered = np.concatenate((np.zeros_like(entered), figures[new]))
        total = np.concatenate((total, figures[new]))
        at, low = np.concatenate((at, rows[new])), np.concatenate((low, least[rows[new]]))
        key = keys[starts[at] + depth - 1] if depth else np.full(len(at), ROOT, keys.dtype)
        groups = np.argsort(key, kind="stable")
        key = key[groups]
        begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        at, key, low = at[groups][begins], key[begins], np.minimum.reduceat(low[groups], begins)
        total, entered, below = (np.add.reduceat(x[groups], begins) for x in (total, entered, below))
        parent = keys[starts[at] + depth - 2] if depth > 1 else np.full(len(at), ROOT, keys.dtype)
        yield np.full(len(at), depth), at, key, parent, low, total, entered, below


def binary(keys: np.ndarray) -> pa.Array:
    data = pa.py_buffer(keys.tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), len(keys), [None, data]).cast(pa.binary())


def find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of distinct conversations (last, path, chars, conv_id, n_convs) with their members."""
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column("path").to_pylist()
        lengths = np.array([len(p) // KEY for p in paths], np.int64)
        levels = descend(paths, batch.column("conv_id").to_numpy(), np.arange(len(paths)), lengths,
                         batch.column("n_convs").to_numpy()[:, None])
        depth, at, key, parent, low, total, entered, _ = map(np.concatenate, zip(*levels, strict=True))
        # Characters of the last turn; 0 stands before all turns, for the root.
        chars = np.concatenate(([0], batch.column("chars").flatten().to_numpy()))
        place = np.where(depth > 0, (np.cumsum(lengths) - lengths)[at] + depth, 0)
        yield pa.record_batch([
            binary(key), binary(parent), pa.array(depth.astype(np.int32)), pa.array(chars[place].astype(np.int32)),
            batch.column("last").take(pa.array(at)), pa.array(low), pa.array(total[:, 0]), pa.array(entered[:, 0])],
            ["key", "parent", "depth", "chars", "owner", "conv_id", "n_convs", "n_ended"])


def sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What owned nodes (path, owned: depth, saved, leaf) add to the nodes above them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        owned = batch.column("owned")
        own = owned.flatten()
        saved, leaf = own.field("saved").to_numpy(), own.field("leaf").to_numpy()
        counts = owned.value_lengths().to_numpy()
        levels = descend(batch.column("path").to_pylist(), np.zeros(batch.num_rows, np.int64),
                         np.repeat(np.arange(batch.num_rows), counts), own.field("depth").to_numpy().astype(np.int64),
                         np.stack((saved, leaf, np.ones_like(saved)), axis=1))
        _, _, key, _, _, total, _, below = map(np.concatenate, zip(*levels, strict=True))
        yield pa.record_batch([binary(key), pa.array(total[:, 0]), pa.array(total[:, 1]), pa.array(below[:, 2])],
                              ["key", "saved_tokens", "n_leaves", "n_children"])


def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (last, conv_id) as one text of ids for each node and batch."""
    for batch in batches:
        rows = zip(batch.column("last").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
        texts = [(last, own[0], ",".join(map(str, own))) for last, group in groupby(rows, lambda r: r[0])
                 if (own := [i for _, i in group if i is not None])]
        yield pa.record_batch([pa.array([t[k] for t in texts], kind) for k, kind in enumerate(
            (pa.binary(), pa.int64(), pa.string()))], ["key", "first_id", "ids"])


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each key, which follow each other in order."""
    def texts() -> Iterator[tuple[bytes, str]]:
        for batch in batches:
            yield from zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True)

    for key, group in groupby(texts(), lambda r: r[0]):
        digest, comma = sha256(), b""
        for _, ids in group:
            digest.update(comma + ids.encode())
            comma = b","
        yield pa.record_batch([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256) of every node at which conversations end.

    Ranges of ids are joined to texts in parallel, also those of one node; only
    the hashing itself, which has to follow the order, meets in one task, as a stream.
    """
    texts = (paths.select("last", "conv_id").repartitionByRange("last", "conv_id").sortWithinPartitions("last", "conv_id")
             .mapInArrow(join_ids, "key binary, first_id bigint, ids string"))
    return (texts.repartition("key").sortWithinPartitions("key", "first_id")
            .mapInArrow(hash_ids, "key binary, ends_sha256 string"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """The trie's nodes: every distinct sequence of first turns, from the empty one on.

    ``conversations`` has (conv_id, turns: array of role and text), one row per
    conversation; other columns are ignored. Null turns, roles and texts count as
    empty; a conversation without turns ends at the root. Rows that repeat a
    conv_id each count. No conversations, no nodes.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (characters that need no second pass when members share
    their prefix, over the subtree) and ends_sha256 (of the ids that end here).
    """
    said = lambda t, name: F.coalesce(t[name], F.lit(""))
    turns = F.coalesce("turns", F.array())
    described = conversations.select(
        "conv_id", F.transform(turns, lambda t: F.char_length(said(t, "text"))).alias("chars"),
        F.transform(turns, lambda t: F.unhex(F.md5(F.concat(
            F.char_length(said(t, "role")), F.lit(":"), said(t, "role"), said(t, "text"))))).alias("turns"))
    paths = stage(described.mapInArrow(chain_keys, "conv_id bigint, chars array<int>, path binary, last binary"), "paths")
    distinct = stage(paths.groupBy("last").agg(
        F.first("path").alias("path"), F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs")), "distinct-paths")
    nodes = stage(distinct.mapInArrow(find_nodes, NODE).groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        F.min("owner").alias("owner"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_ended").alias("n_ended")), "nodes")
    owned = nodes.groupBy(F.col("owner").alias("last")).agg(F.collect_list(F.struct(
        "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        (F.col("n_ended") == F.col("n_convs")).cast("long").alias("leaf"))).alias("owned"))
    subtrees = distinct.select("last", "path").join(owned, "last").select("path", "owned").mapInArrow(
        sum_subtrees, BELOW).groupBy("key").agg(*(F.sum(c).alias(c) for c in ("saved_tokens", "n_leaves", "n_children")))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtrees, "key").join(end_digests(paths), "key", "left")
            .join(parents, "parent", "left").select(
                "conv_id", F.col("depth").cast("long").alias("depth"),
                F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
