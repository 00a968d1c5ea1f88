"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

A document longer than CHUNK characters is cut anywhere. What a cut leaves open
is the piece that lies across it: the boundary state. For each chunk, a small
matrix says which state at its left end can lead to which at its right end (zero
where it can, minus infinity elsewhere; only the zeros are stored). The matrices
of a document multiply in order, the one possible path gives each chunk its two
states, and every chunk is then traced back on its own.

Byte-pair encoding fits this scan because a sequence of pieces is the encoding
of its text exactly if each two neighbours are the encoding of theirs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsight.llm.store import read, stage

CHUNK = 50_000
# Characters of the neighbours that a chunk sees; no piece is longer.
MARGIN = 16
BEGIN = -1
# Texts of ordinary length whose ids a task holds at once.
ROWS = 500


class PieceModel:
    """Encodes texts, parts of texts between two boundary states, and decodes ids."""

    def __init__(self, model: bytes):
        self.model, self.loaded = model, False

    def __getstate__(self) -> dict:
        return {"model": self.model, "loaded": False}

    def load(self) -> PieceModel:
        if not self.loaded:
            import sentencepiece
            self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            ids = range(sp.vocab_size())
            self.pieces = {sp.id_to_piece(i): (sp.get_score(i), i) for i in ids
                           if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))}
            self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
            raw = [b"" if sp.is_control(i) else sp.id_to_piece(i).replace("▁", " ").encode() for i in ids]
            for value, i in enumerate(self.bytes):
                raw[i] = bytes([value])
            self.raw = pa.array(raw, pa.binary())
            self.joined = lru_cache(200_000)(self._joined)
            self.loaded = True
        return self

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text), np.int32)

    def _joined(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart when their text is encoded."""
        parts = list(left + right)
        while True:
            merges = [(-self.pieces[parts[i] + parts[i + 1]][0], i) for i in range(len(parts) - 1)
                      if parts[i] + parts[i + 1] in self.pieces]
            if not merges:
                return parts == [left, right]
            i = min(merges)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def paths(self, text: str, start: int, before: str | None, stop: int) -> dict[tuple[int, int], tuple[int, int] | None]:
        """Pieces (from, to) that can follow ``before`` at ``start``, up to those that reach ``stop``; with their predecessors."""
        found: dict[tuple[int, int], tuple[int, int] | None] = {}
        at: dict[int, list[tuple[int, int] | None]] = {start: [None]}
        for here in range(start, stop):
            for last in at.pop(here, ()):
                left = before if last is None else text[last[0]:last[1]]
                for end in range(here + 1, min(here + MARGIN, len(text)) + 1):
                    piece = text[here:end]
                    if (end == here + 1 or piece in self.pieces) and (here, end) not in found and (
                            left is None or self.joined(left, piece)):
                        found[here, end] = last
                        at.setdefault(end, []).append((here, end))
        return found

    def word_starts(self, text: str, start: int, stop: int) -> tuple[int, int]:
        """First and last place in [start, stop] where a run of spaces follows other text, or (-1, -1)."""
        places = [-1, -1]
        for k, (find, low, high) in enumerate(((text.find, start, stop), (text.rfind, start, stop))):
            at = find("▁", max(low, 1), high)
            while at > 0 and text[at - 1] == "▁":
                low, high = (at + 1, high) if k == 0 else (low, at)
                at = find("▁", max(low, 1), high)
            places[k] = at if at > 0 else -1
        return places[0], places[1]

    def leave(self, text: str, enter: int, left: int, right: int) -> dict[int, tuple]:
        """States at ``right`` that state ``enter`` at ``left`` can lead to, each with how to trace it back."""
        begin = 0 if enter == BEGIN else left + enter % 64
        before = None if enter == BEGIN else text[left - enter // 64:begin]
        if begin >= right:
            return {(right - left + enter // 64) * 64 + begin - right: (None, None, begin, None, None)}
        first, last = self.word_starts(text, begin, right)
        head = None
        if first >= 0 and first > begin:
            head = self.paths(text, begin, before, first)
            if not any(end == first for _, end in head):
                return {}
        middle = last if first >= 0 else begin
        tail = self.paths(text, middle, before if first < 0 or first == begin == last else None, right)
        return {(right - s) * 64 + e - right: (head, first, middle, tail, (s, e)) for s, e in tail if e >= right}

    def transfer(self, text: str, left: int, right: int) -> list[dict[str, int]]:
        """Pairs of states (enter, leave) that are possible for the chunk text[left:right]."""
        enters = [BEGIN] if not left else [
            (left - s) * 64 + e - left for s in range(max(0, left - MARGIN), left)
            for e in range(left, min(s + MARGIN, len(text)) + 1) if e == s + 1 or text[s:e] in self.pieces]
        return [{"enter": a, "leave": b} for a in enters for b in self.leave(text, a, left, right)]

    def to_ids(self, text: str, pieces: list[tuple[int, int]]) -> list[int]:
        out: list[int] = []
        for s, e in pieces:
            known = self.pieces.get(text[s:e])
            out += [known[1]] if known else [self.bytes[b] for b in text[s:e].encode("utf-8", "replace")]
        return out

    def trace(self, text: str, enter: int, leave: int, left: int, right: int) -> np.ndarray:
        """Ids of the pieces that begin at or after the entering piece's end and before ``right``."""
        head, first, middle, tail, at = self.leave(text, enter, left, right)[leave]

        def back(found, piece) -> list[tuple[int, int]]:
            way = []
            while piece is not None:
                way.append(piece)
                piece = found[piece]
            return way[::-1]

        ids: list[int] = []
        if head:
            ids += self.to_ids(text, back(head, next(p for p in head if p[1] == first)))
        between = self.encode(text[first + 1:middle].replace("▁", " ")) if tail and 0 <= first < middle else []
        rest = self.to_ids(text, back(tail, at)) if tail else []
        return np.concatenate((np.array(ids, np.int32), np.asarray(between, np.int32), np.array(rest, np.int32)))

    def decode(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        data = pc.take(self.raw, pa.array(ids))
        return data.buffers()[2].to_pybytes()[:sum_of_lengths(data)].decode("utf-8", "replace")[1:]


def sum_of_lengths(data: pa.BinaryArray) -> int:
    return int(np.frombuffer(data.buffers()[1], np.int32)[len(data)])


def id_lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))


def functions(model: Broadcast) -> dict:
    """The steps that run in Python, by name."""

    def transfer(texts: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        pieces = model.value.load()
        return pa.array([pieces.transfer(*x) for x in zip(texts.to_pylist(), left.to_pylist(), right.to_pylist(), strict=True)],
                        pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32())])))

    def trace(texts: pa.Array, enter: pa.Array, leave: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        pieces = model.value.load()
        columns = (c.to_pylist() for c in (texts, enter, leave, left, right))
        return id_lists([pieces.trace(*x) for x in zip(*columns, strict=True)])

    def decode(ids: pa.Array) -> pa.Array:
        pieces = model.value.load()
        return pa.array([pieces.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.string())

    return {"decode": F.arrow_udf(decode, "string"),
            "transfer": F.arrow_udf(transfer, "array<struct<enter: int, leave: int>>"), "trace": F.arrow_udf(trace, "array<int>")}


def encoder(model: Broadcast):
    """Adds the ids of ``text`` and what they decode to, for a few rows at a time."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model.value.load()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = [pieces.encode(t.as_py() or "") for t in part.column("text")]
                yield pa.record_batch([*part.columns, id_lists(ids), pa.array(map(pieces.decode, ids), pa.string())],
                                      [*part.schema.names, "_ids", "_decoded"])

    return encode


def only_path(matrices: pa.Array) -> pa.Array:
    """The states at all cuts of each document, from its chunks' matrices in order."""
    out = []
    for chunks in matrices.to_pylist():
        reached, ways = {BEGIN}, []
        for pairs in chunks:
            step = {p["leave"]: p["enter"] for p in pairs if p["enter"] in reached}
            ways.append(step)
            reached = set(step)
        state = next(s for s in reached if s % 64 == 0)
        states = [state]
        for step in reversed(ways):
            states.append(step[states[-1]])
        out.append(states[::-1])
    return pa.array(out, pa.list_(pa.int32()))


def encode_giants(docs: DataFrame, steps: dict, chunk: int) -> DataFrame:
    """(row, ids) for the documents (row, text), each encoded in chunks of ``chunk`` characters."""
    marked = docs.select("row", F.concat(F.lit("▁"), F.translate("text", " ", "▁")).alias("text"))
    count = F.ceil(F.char_length("text") / chunk).cast("int")
    cut = marked.select("row", "text", F.explode(F.sequence(F.lit(0), count - 1)).alias("k"))
    left = F.least(F.col("k") * chunk, F.lit(MARGIN))
    chunks = stage(cut.select(
        "row", "k", left.alias("left"), F.least(left + chunk, left + F.char_length("text") - F.col("k") * chunk).alias("right"),
        F.substr("text", F.col("k") * chunk - left + 1, left + chunk + MARGIN).alias("text")), "chunks")
    matrices = chunks.select("row", F.struct("k", steps["transfer"]("text", "left", "right").alias("pairs")).alias("m"))
    path = (matrices.groupBy("row").agg(F.sort_array(F.collect_list("m")).alias("m"))
            .select("row", F.arrow_udf(only_path, "array<int>")(F.col("m.pairs")).alias("states")))
    ids = chunks.join(path, "row").select("row", F.struct("k", steps["trace"](
        F.col("text"), F.get("states", F.col("k")), F.get("states", F.col("k") + 1), F.col("left"), F.col("right")).alias("ids")).alias("part"))
    return ids.groupBy("row").agg(F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("ids"))


def encode_documents(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``docs`` (doc_id, text and others) plus ``_ids`` and ``_decoded``, the text that the ids stand for.

    The ids are those of the SentencePiece library for the whole text. A null or
    empty text has none; repeated rows each get theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(model))
    steps = functions(shared)
    giant = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    small = docs.where(~giant).mapInArrow(encoder(shared), StructType(
        [*docs.schema, *StructType.fromDDL("_ids array<int>, _decoded string")]))
    keyed = docs.where(giant).withColumn("_row", F.xxhash64("doc_id", "text"))
    giants = stage(encode_giants(keyed.select(F.col("_row").alias("row"), "text").dropDuplicates(["row"]), steps, chunk), "giant-ids")
    large = keyed.join(giants.select(F.col("row").alias("_row"), F.col("ids").alias("_ids")), "_row").select(*docs.columns, "_ids")
    return small.unionByName(large.withColumn("_decoded", steps["decode"]("_ids")))


def read_model(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids, restored): restored tells whether decoding gives the text back."""
    done = encode_documents(docs.select("doc_id", "text"), model)
    return done.select("doc_id", F.size("_ids").cast("long").alias("n_tokens"), F.col("_ids").alias("ids"),
                       F.col("_decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("restored"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document."""
    return piece_ids(read(spark, folder, "documents"), read_model())
