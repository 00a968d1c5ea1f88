"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every word sequence that occurs in a test item. Training
words are streamed through it once; at each word it knows the longest item
passage that ends there. Passages of WINDOW words, and whole items that are
shorter, count as leaked and are cut from the text. So are passages that item
wording covers nearly whole, though single words were changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.store import read, stage

WINDOW = 10
# A passage is covered if runs of at least RUN words from items, with gaps of at most
# GAP words, make up COVERAGE of it and it is at least PASSAGE words long.
RUN, GAP, COVERAGE, PASSAGE = 5, 2, 0.8, 2 * WINDOW
# Item words that one automaton holds (about 1 KB of memory each). A larger
# benchmark is matched in several passes over the documents.
BLOCK_WORDS = 200_000

# A-Z become a-z; other ASCII characters than letters and digits become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
FOUND = ("struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>")
FOUND_ARROW = pa.struct([("n_words", pa.int64()),
                         ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                         ("items", pa.list_(pa.string()))])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences, with the items behind each leaked window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # For each state, (window length, items) that a match reaching it completes.
        owners: dict[tuple[int, int], set[str]] = {}
        for item, words in items:
            size, state, length = min(window, len(words)), 0, 0
            for word in words:
                state, length = self.next[state][word], length + 1
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                    length = self.length[state]
                if length >= size:
                    owners.setdefault((state, size), set()).add(item)
        own: dict[int, list[tuple[int, set[str]]]] = {}
        for (state, size), found in owners.items():
            own.setdefault(state, []).append((size, found))
        self.windows: list[list[tuple[int, set[str]]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            inherited = self.windows[self.link[state]]
            self.windows[state] = inherited + own[state] if state in own else inherited
        self.least = [min((size for size, _ in w), default=1 << 60) for w in self.windows]

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at != -1:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: bytes, known: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while at != -1 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def scan(self, words: list[bytes], covered: bool = False) -> tuple[list[list[int]], set[str]]:
        """Leaked word ranges (first, last), merged where they touch, and their items.

        With ``covered``, the ranges include covered passages.
        """
        runs: list[tuple[int, int]] = []
        spans: list[list[int]] = []
        items: set[str] = set()
        step, link, lengths, least = self.next, self.link, self.length, self.least
        state = length = 0
        for i, word in enumerate(words):
            to = step[state].get(word)
            if to is None and length >= RUN:
                runs.append((i - length, i - 1))
            while to is None and state:
                state = link[state]
                length = lengths[state]
                to = step[state].get(word)
            if to is None:
                continue
            state = to
            length += 1
            if length >= least[state]:
                done = [(size, found) for size, found in self.windows[state] if size <= length]
                first = i + 1 - max(size for size, _ in done)
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, i])
                for _, found in done:
                    items |= found
        if covered:
            if length >= RUN:
                runs.append((len(words) - length, len(words) - 1))
            spans = merge(spans + covered_passages(runs))
        return spans, items


def item_blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Test items in blocks of at most BLOCK_WORDS words (or one longer item)."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row.text)
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        if words:
            block.append((row.item_id or "", words))
            size += len(words)
    yield block


def merge(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def covered_passages(runs: list[tuple[int, int]]) -> list[list[int]]:
    """Passages that ``runs`` (first, last; in order) cover nearly whole."""
    passages: list[list[int]] = []
    for first, last in runs:
        if passages and first <= passages[-1][1] + 1 + GAP:
            passage = passages[-1]
            passage[2] += last - max(first - 1, passage[1])
            passage[1] = last
        else:
            passages.append([first, last, last - first + 1])
    return [[a, b] for a, b, n in passages if b - a + 1 >= PASSAGE and n >= COVERAGE * (b - a + 1)]


def leak_scanner(automaton: Broadcast, covered: bool):
    def scan(texts: pa.Array) -> pa.Array:
        matcher, out = automaton.value, []
        for text in texts:
            words = words_of(text.as_py())
            spans, leaked = matcher.scan(words, covered)
            out.append({"n_words": len(words), "items": list(leaked),
                        "spans": [{"first": a, "last": b} for a, b in spans]})
        return pa.array(out, FOUND_ARROW)

    return scan


def scan_blocks(docs: DataFrame, blocks: Iterator[list[tuple[str, list[bytes]]]], covered: bool = False) -> DataFrame:
    """``docs`` plus ``_found``, what the items of all ``blocks`` leak; without any block just ``docs``."""
    spark, found = docs.sparkSession, docs
    for block in blocks:
        automaton = spark.sparkContext.broadcast(ItemAutomaton(block))
        matched = F.arrow_udf(leak_scanner(automaton, covered), FOUND)(F.col("text"))
        if found is docs:
            found = docs.withColumn("_found", matched)
        else:
            found = stage(found, "leaks").withColumn("_more", matched).withColumn("_found", F.struct(
                F.col("_found.n_words"), F.concat("_found.spans", "_more.spans").alias("spans"),
                F.array_union("_found.items", "_more.items").alias("items"))).drop("_more")
    return found


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` plus ``_found``: word count, leaked word ranges and the leaked items.

    A null or wordless text has no words and no leaks; null and wordless items
    match nothing; rows with the same item_id count as one item. Only the items
    reach the driver, a block at a time.
    """
    return scan_blocks(docs, item_blocks(items))


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given word ranges; the gap closes to one space."""
    places = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for first, last in merge([list(s) for s in spans]):
        out.append(text[at:places[first][0]].rstrip(" "))
        at = places[last][1]
    return " ".join(p for p in [*out, text[at:].lstrip(" ")] if p)


def leak_cutter(automaton: Broadcast):
    """Cuts what the automaton finds, and what earlier ones found, from texts."""
    def cut(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        matcher, out = automaton.value, []
        for text, known in zip(texts, earlier, strict=True):
            text = text.as_py()
            spans = [(s["first"], s["last"]) for s in known.as_py() or []] + matcher.scan(words_of(text), covered=True)[0]
            out.append(cut_spans(text, spans) if spans else text)
        return pa.array(out, pa.string())

    return cut


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with leaked and covered passages cut from ``text``; rows without any stay as they are.

    The last block of items is matched in the step that cuts, so that a task needs
    one Python process.
    """
    blocks, last = item_blocks(items), []

    def all_but_last() -> Iterator[list[tuple[str, list[bytes]]]]:
        last.append(next(blocks))
        for block in blocks:
            yield last.pop()
            last.append(block)

    found = scan_blocks(docs, all_but_last(), covered=True)
    earlier = F.col("_found.spans") if found is not docs else F.lit(None).cast("array<struct<first: int, last: int>>")
    automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(last[0]))
    return found.withColumn("text", F.arrow_udf(leak_cutter(automaton), "string")("text", earlier)).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Leaked words and items of every document."""
    found = find_leaks(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    covered = F.array_distinct(F.flatten(F.transform("_found.spans", lambda s: F.sequence(s["first"], s["last"]))))
    n_hit = F.size(covered).cast("long")
    return found.select(
        "doc_id", "_found.n_words", n_hit.alias("n_hit"), F.size("_found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("_found.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
