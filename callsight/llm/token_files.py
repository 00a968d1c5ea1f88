"""Token ids in Arrow files made for random access.

All documents, in ascending doc_id order and each followed by an end id, form
one long stream of ids. It is cut into sequences of equal length, which are
stored as fixed-size lists beside a mask (false only on the padding of a file's
last sequence). Since every sequence has the same length, any one is found by
its number in the memory-mapped file, without reading or copying others.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsight.llm.store import read, stage
from callsight.llm.words import WordEncoder
from callsight.session import new_output_dir, open_folder

SEQUENCE = 2048
BATCH = 64
END_ID = 2
WHITE_SPACE = "[" + "".join(filter(str.isspace, map(chr, range(0x3001)))) + "]"
# A space between other white space: the tokenizer may put the run into one token.
WHITE_SPACE_RUN = f"{WHITE_SPACE} {WHITE_SPACE}"


def load_byte_bpe(model: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(model.decode())
    # The vocabulary writes a space as this letter.
    spaced = np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(tokenizer.get_vocab_size())])
    return lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, spaced


def byte_bpe_encoder(model: bytes) -> WordEncoder:
    """Encoder for a tokenizer file; texts that hold one of its added tokens are encoded whole."""
    added = [re.escape(token["content"]) for token in json.loads(model)["added_tokens"]]
    return WordEncoder(model, load_byte_bpe, "|".join([WHITE_SPACE_RUN, *added]), "uint16")


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in record batches."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.waiting, self.size = length, [], 0
        self.type = pa.list_(pa.from_numpy_dtype(dtype), length)
        self.schema = pa.schema([("ids", self.type), ("mask", pa.list_(pa.bool_(), length))],
                                metadata={"sequence_length": str(length)})
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= self.length * BATCH:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % (self.length * BATCH)
            for start in range(0, whole, self.length * BATCH):
                self._write(ids[start:start + self.length * BATCH], self.length * BATCH)
            self.waiting, self.size = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


def write_token_files(docs: DataFrame, encoder: WordEncoder, folder: str, length: int = SEQUENCE) -> DataFrame:
    """Write ``docs`` (doc_id, text) under ``folder``; returns the index of documents.

    The index has (file, part, doc_id, at, n_tokens): where in which file a
    document's ids begin. A null text is an empty document of one end id, rows
    with equal doc_id follow each other by text. A task that runs again writes
    another file; only files in the index count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), shared.value
        files, base = open_folder(folder)
        name, at, writer = f"part-{part:06d}-{uuid.uuid4().hex}.arrow", 0, None
        end = np.array([END_ID], encode.dtype)
        for batch in batches:
            if writer is None:
                files.create_dir(base, recursive=True)
                sink = files.open_output_stream(f"{base}/{name}")
                writer = SequenceWriter(sink, encode.dtype, length)
            starts, sizes = [], []
            for ids in encode.all_ids(text.as_py() or "" for text in batch.column("text")):
                writer.add(ids)
                writer.add(end)
                starts.append(at)
                sizes.append(len(ids) + 1)
                at += sizes[-1]
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([name] * len(starts)), "part": pa.array([part] * len(starts), pa.int64()),
                "doc_id": batch.column("doc_id"), "at": pa.array(starts, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
        if writer:
            writer.close()
            sink.close()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return stage(ordered.mapInArrow(write, "file string, part long, doc_id long, at long, n_tokens long"), "token-index")


def document_ids(folder: str):
    """Reads each document of an index back from its file: adds the crc32 of its ids."""

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        name = stream = None
        for batch in batches:
            found = []
            for file, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens")), strict=True):
                if file != name:
                    name = file
                    local = isinstance(files, pa.fs.LocalFileSystem)
                    source = pa.memory_map(f"{base}/{name}") if local else files.open_input_file(f"{base}/{name}")
                    stream = pa.ipc.open_file(source)
                    length = int(stream.schema.metadata[b"sequence_length"])
                    k, held = -1, None
                checksum = 0
                while n:
                    if at // (length * BATCH) != k:
                        k = at // (length * BATCH)
                        held = stream.get_batch(k).column("ids").flatten().to_numpy()
                    here = held[at % (length * BATCH):][:n]
                    checksum = zlib.crc32(here.astype("<u4").tobytes(), checksum)
                    at, n = at + len(here), n - len(here)
                found.append(checksum)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=[*batch.schema.names, "ids_crc32"])

    return read_back


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        encoder = byte_bpe_encoder(file.read())
    out = new_output_dir(spark, "tokens")
    index = write_token_files(read(spark, folder, "documents"), encoder, out)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    schema = "file string, part long, doc_id long, at long, n_tokens long, ids_crc32 long"
    return index.mapInArrow(document_ids(out), schema).join(offsets, "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "file")
