"""License scans: templates with optional and replaceable regions, compiled to token automata.

A state of an automaton is a word of the template that was just read; it knows
which words may come next. Optional regions are ways around their words, and
replaceable regions are words that fit any other. A passage matches only if all
the mandatory wording stands in it, word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.decontaminate import words_of
from callsight.llm.license_texts import TEMPLATES
from callsight.llm.store import read

# Phrases that name a license wherever they stand, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

MARK = re.compile(r"\[|\]|\{\d+\}|\{|\||\}|[^\[\]{}|]+")
PLACES = "array<struct<label: string, first: int, last: int, named: boolean>>"
PLACES_ARROW = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("named", pa.bool_())]))


class TokenAutomaton:
    """Finds the passages that a template accepts."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []  # None fits any word
        self.follow: list[set[int]] = []
        self.first, self.last, _ = self._sequence(MARK.findall(template))
        self._find_anchor()

    def _word(self, word: bytes | None) -> tuple[set[int], set[int], bool]:
        self.words.append(word)
        self.follow.append(set())
        return {len(self.words) - 1}, {len(self.words) - 1}, False

    def _append(self, a: tuple, b: tuple) -> tuple[set[int], set[int], bool]:
        for state in a[1]:
            self.follow[state] |= b[0]
        return a[0] | b[0] if a[2] else a[0], b[1] | a[1] if b[2] else b[1], a[2] and b[2]

    def _sequence(self, marks: list[str]) -> tuple[set[int], set[int], bool]:
        """First and last states of what ``marks`` say up to the end of their region, and whether it can be empty."""
        choices, done = [], (set(), set(), True)
        while marks:
            mark = marks.pop(0)
            if mark in "]}":
                break
            if mark == "|":
                choices.append(done)
                done = (set(), set(), True)
            elif mark == "[":
                first, last, _ = self._sequence(marks)
                done = self._append(done, (first, last, True))
            elif mark == "{":
                done = self._append(done, self._sequence(marks))
            elif mark[0] == "{":
                for _ in range(int(mark[1:-1])):
                    done = self._append(done, (*self._word(None)[:2], True))
            else:
                for word in words_of(mark):
                    done = self._append(done, self._word(word))
        choices.append(done)
        return set().union(*(c[0] for c in choices)), set().union(*(c[1] for c in choices)), any(c[2] for c in choices)

    def _find_anchor(self) -> None:
        """The longest wording that every match holds, and how few or many words can stand before it."""
        n = len(self.words)  # states only lead to later ones
        ways_from, ways_to = [0] * n, [int(s in self.first) for s in range(n)]
        fewest, most = [0 if s in self.first else n for s in range(n)], [0] * n
        for state in reversed(range(n)):
            ways_from[state] = int(state in self.last) + sum(ways_from[to] for to in self.follow[state])
        for state in range(n):
            for to in self.follow[state]:
                ways_to[to] += ways_to[state]
                fewest[to], most[to] = min(fewest[to], fewest[state] + 1), max(most[to], most[state] + 1)
        ways = sum(ways_from[s] for s in self.first)
        runs: list[list[int]] = [[]]
        for state in range(n):
            if self.words[state] is None or ways_to[state] * ways_from[state] < ways:
                continue
            if runs[-1] and self.follow[runs[-1][-1]] != {state}:
                runs.append([])
            runs[-1].append(state)
        longest = max(runs, key=lambda run: sum(len(self.words[s]) for s in run))
        if not longest:
            raise ValueError("a template needs mandatory words")
        self.anchor = b" " + b" ".join(self.words[s] for s in longest) + b" "
        self.fewest, self.most = fewest[longest[0]], most[longest[0]]

    def match(self, words: list[bytes], start: int) -> int | None:
        """Last word of the longest match that begins at ``start``."""
        found, states = None, self.first
        for i in range(start, len(words)):
            states = {s for s in states if self.words[s] is None or self.words[s] == words[i]}
            if not states:
                break
            if states & self.last:
                found = i
            states = set().union(*(self.follow[s] for s in states))
        return found

    def places(self, words: list[bytes], line: bytes) -> Iterator[tuple[int, int]]:
        """First and last words of the matches in ``words``, which ``line`` holds between spaces."""
        end = -1
        for at in phrase_places(line, self.anchor):
            for start in range(max(at - self.most, end + 1), at - self.fewest + 1):
                last = self.match(words, start)
                if last is not None:
                    yield start, last
                    end = last
                    break


def phrase_places(line: bytes, phrase: bytes) -> Iterator[int]:
    """Number of the first word of ``phrase`` at each of its places."""
    word, before, at = 0, 0, line.find(phrase)
    while at >= 0:
        word += line.count(b" ", before, at)
        yield word
        before, at = at, line.find(phrase, at + 1)


def license_places(text: str | None, automata: dict[str, TokenAutomaton], phrases: dict[bytes, str]) -> tuple[int, list[dict]]:
    """Number of words of a text, and its places (label, first, last, named by a phrase alone)."""
    words = words_of(text)
    line = b" ".join([b"", *words, b""])
    found = [{"label": label, "first": at, "last": at + phrase.count(b" ") - 2, "named": True}
             for phrase, label in phrases.items() for at in phrase_places(line, phrase)]
    return len(words), found + [{"label": label, "first": first, "last": last, "named": False}
                                for label, automaton in automata.items() if automaton.anchor in line
                                for first, last in automaton.places(words, line)]


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` plus ``_licenses``: ``n_words``, and ``places`` (label, first and last word, named).

    A place is ``named`` where only one of ``phrases`` stands, else the wording of
    a whole template does. A null or empty text has no words and no places;
    repeated rows each get theirs. ``docs`` needs text and keeps its other columns,
    except one called ``_licenses``.
    """
    automata = {label: TokenAutomaton(template) for label, template in templates.items()}
    lines = {b" " + b" ".join(words_of(phrase)) + b" ": label for phrase, label in phrases.items()}

    def scan(texts: pa.Array) -> pa.Array:
        found = [license_places(text.as_py(), automata, lines) for text in texts]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                           pa.array([places for _, places in found], PLACES_ARROW)], ["n_words", "places"])

    return docs.withColumn("_licenses", F.arrow_udf(scan, f"struct<n_words: bigint, places: {PLACES}>")("text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document; ``score`` is the share of its words that stand in license wording."""
    places = F.col("_licenses.places")
    named = F.filter(places, lambda p: p["named"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")
    covered = F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p["first"], p["last"])))))
    starts = F.transform(named, lambda p: p["first"].cast("long"))
    return scan_licenses(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "_licenses.n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(places).alias("labels"),
        (covered / F.greatest("_licenses.n_words", F.lit(1))).alias("score"))
