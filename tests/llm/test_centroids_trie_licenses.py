"""Centroid clustering, prefix tries and license scans against plain Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from callsight.llm import centroids, licenses, prefix_trie
from callsight.llm.license_texts import TEMPLATES


def plain_clusters(vectors, k, rounds, seed):
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest())
    centres = [list(v) for _, v in order[:k]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    near = lambda v: min((gap(v, c), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in vectors:
            own[near(v)[1]].append(v)
        for i, members in own.items():
            centres[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {i: near(v) for i, v in vectors}, centres


@pytest.mark.parametrize(("width", "n"), [(1, 120), (2, 120), (3, 120), (5, 3)])
def test_clusters_match_plain_version(spark, width, n):
    rnd = random.Random(width)
    whole = [(i, [rnd.randint(-3000, 3000) for _ in range(5)]) for i in range(n)]
    whole += [(1000 + i, whole[0][1]) for i in range(n)]
    rows = [(i, [x / 1024 + rnd.random() / 2048 for x in v], "web") for i, v in whole]
    # Vectors that can't be used.
    rows += [(5000, None, "a"), (5001, [1.0] * 4, "a"), (5002, [1.0, None, 1.0, 1.0, 1.0], "a"), (5003, [], "a"),
             (5004, [float("nan")] * 5, "a"), (5005, [float("-inf")] * 5, "a"), (5006, [1e30] * 5, "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(3)
    found = {r["vec_id"]: r for r in centroids.cluster_vectors(table, 5, k=4, rounds=6, width=width).collect()}
    expected, centres = plain_clusters(whole, 4, 6, 3)
    assert {i: (r["distance"], r["cluster"]) for i, r in found.items()} == expected
    for r in found.values():
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()
        assert r["cluster_inertia"] == sum(d for d, c in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for d, _ in expected.values())


def test_no_vectors_give_no_clusters(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(empty, 64).collect() == []


def plain_trie(conversations):
    members, ended = defaultdict(list), defaultdict(list)
    for i, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
        ended[turns].append(i)
    rows = []
    for node, own in members.items():
        under = [n for n in members if n[:len(node)] == node]
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in under),
            sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in under) for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(",".join(map(str, sorted(ended[node]))).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_trie_matches_plain_version(spark, seed):
    rnd = random.Random(seed)
    # Made-up turns; few different ones, so that conversations share them.
    turn = lambda: (rnd.choice(["user", "assistant", None]), rnd.choice(["hi", "yes", "", None, "Grüße 😀"]))
    rows = [(i, [turn() for _ in range(rnd.randint(0, 4))]) for i in range(150)]
    long = [turn() for _ in range(300)]
    rows += [(200, long), (201, long[:290]), (202, [*long[:250], ("user", "end")]), (203, None), (204, long), (204, long[:2])]
    table = spark.createDataFrame([(i, t, 0) for i, t in rows],
                                  "conv_id long, turns array<struct<role: string, text: string>>, depth int").repartition(5)
    found = [tuple(r) for r in prefix_trie.prefix_nodes(table).collect()]
    assert sorted(found, key=str) == sorted(plain_trie(rows), key=str)


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")
    assert prefix_trie.prefix_nodes(empty).collect() == []


def accepted(template, words):
    automaton = licenses.TokenAutomaton(template)
    return list(automaton.places(words, b" ".join([b"", *words, b""])))


def test_automata_match_plain_search():
    rnd = random.Random(7)
    # The template and the wordings it accepts, written out.
    ways = [["a", *b, "c", *d, e] for b in ([], ["b"], ["b", "x"])
            for d in ([], *([w] for w in "abcxy"), *([v, w] for v in "abcxy" for w in "abcxy")) for e in "ay"]
    for _ in range(2000):
        words = rnd.choices("abcxy", k=rnd.randint(0, 14))
        expected, start = [], 0
        while start < len(words):
            ends = [start + len(w) - 1 for w in ways if words[start:start + len(w)] == w]
            if ends:
                expected.append((start, max(ends)))
            start = max(ends) + 1 if ends else start + 1
        assert accepted("a [b [x]] c {2} {a|y}", [w.encode() for w in words]) == expected


def test_license_wording_must_be_whole(documents):
    mit = TEMPLATES["mit"].split("[The Software")[0].replace("[including the next paragraph]", "")
    docs = documents([
        (1, "Released under the MIT License."), (2, "Copyright Somebody\n" + mit.upper()), (3, mit.replace("merge, ", "")),
        (4, "GNU General Public License, version 3 or later. CC BY-NC 4.0; cc by"), (5, None), (6, ""), (6, ""),
        (7, "word " * 200_000 + "Apache License, Version 2.0 apache license")])
    rows = [(r["doc_id"], r["_licenses"]["n_words"], sorted((p["label"], p["first"], p["last"], p["named"]) for p in r["_licenses"]["places"]))
            for r in licenses.scan_licenses(docs).collect()]
    found = {i: places for i, _, places in rows}
    assert found[1] == [("mit", 3, 4, True)] and found[3] == found[5] == found[6] == []
    assert found[2] == [("mit", 2, 1 + len(licenses.words_of(mit)), False)]
    assert found[4] == [("cc-by", 8, 9, True), ("cc-by", 13, 14, True), ("cc-by-nc-4.0", 8, 12, False),
                        ("gpl", 0, 3, True), ("gpl-3.0", 0, 5, False)]
    assert found[7] == [("apache", 200_000, 200_001, True), ("apache", 200_005, 200_006, True),
                        ("apache-2.0", 200_000, 200_004, False)]
    assert len(rows) == 8


@pytest.mark.parametrize("label", TEMPLATES)
def test_templates_accept_their_own_wording(label):
    text = TEMPLATES[label]
    while True:  # innermost regions first: optional wording stays, of several choices the first
        plain = licenses.re.sub(r"\[([^\[\]{}]*)\]|\{\d+\}|\{([^\[\]{}|]*)[^\[\]{}]*\}", lambda m: m[1] or m[2] or "somebody", text)
        if plain == text:
            break
        text = plain
    words = licenses.words_of(text)
    assert accepted(TEMPLATES[label], words) == [(0, len(words) - 1)]
