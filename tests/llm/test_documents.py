"""Operators over documents against plain Python versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from callsight.llm import decontaminate, jaccard, private, quality, shards

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def test_shards_are_even_and_places_gapless(spark, documents, tmp_path):
    docs = documents([(i, " ".join(prose(i, 50))) for i in range(300)] + [(1, None), (None, ""), (None, "")])
    rows = shards.assign_shards(docs, str(tmp_path / "map"), 4).collect()
    assert len(rows) == 303
    load = Counter()
    for shard in range(4):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        load[shard] = sum(r["size"] for r in own)
    assert max(load.values()) - min(load.values()) < 300


def test_rebalancing_moves_few_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(1000)}
    old = shards.deal_slots(sizes, 10)
    new = shards.deal_slots(sizes, 11, old)
    assert sum(old[s] != new[s] for s in sizes) < 130


def test_quality_statistics_and_outliers(documents):
    texts = [(i, " ".join(prose(i, 120))) for i in range(200)]
    # Made-up junk: symbols behind every word.
    texts += [(900, " ".join(w + "&&&" for w in prose(5, 120))), (901, None), (902, "a b a b a b\nx\nx"), (903, "")]
    rows = {r["doc_id"]: r for r in quality.judge_quality(documents(texts), "doc_id").collect()}
    assert all(rows[i]["kept"] for i in range(200))
    assert not rows[900]["base_failed"] and not rows[900]["kept"]
    assert rows[901]["n_words"] == 0 and rows[901]["base_failed"]
    assert (rows[902]["n_words"], rows[902]["n_repeat_words"], rows[902]["n_dup_lines"]) == (8, 6, 1)


def test_menus_are_outliers_beside_clean_texts(documents):
    def with_symbols(seed, n):
        words = prose(seed, 120)
        words[:2 * n:2] = ["|"] * n
        return " ".join(words)

    texts = [(i, " ".join(prose(i, 120))) for i in range(100)]
    # Made-up menus with 30 symbols per 100 words, and texts with 5.
    texts += [(i, with_symbols(i, 36)) for i in range(200, 210)] + [(i, with_symbols(i, 6)) for i in range(300, 310)]
    kept = {r["doc_id"] for r in quality.judge_quality(documents(texts), "doc_id").where("kept").collect()}
    assert kept == {*range(100), *range(300, 310)}


def test_near_copies_match_brute_force(documents):
    random.seed(4)
    texts, k = [], 0
    for group in range(12):
        base = prose(group, 150)
        for _ in range(8):
            words = list(base)
            for _ in range(random.randint(0, 8)):
                words[random.randrange(150)] = random.choice(WORDS)
            texts.append((k := k + 1, " ".join(words)))
    texts += [(500, None), (501, ""), (502, "One two"), (503, "one  TWO"), (504, texts[0][1]), (504, texts[0][1])]
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    docs = documents(texts)
    rows = jaccard.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert all((r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), label[r["doc_id"]]) for r in rows)
    kept = [r["doc_id"] for r in jaccard.keep_one_copy(docs).collect()]
    assert sorted(kept) == sorted(set(label.values()))


def test_leaks_are_found_and_cut(spark, documents):
    item = "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11 q12"
    items = spark.createDataFrame([(1, item), (2, "Tiny item!"), (3, None), (4, " ")], "item_id long, text string")
    docs = documents([(1, "before, " + item.upper() + " after"), (2, "a tiny ITEM here"), (3, "q1 q2 q3"), (4, None)])
    found = {r["doc_id"]: r["_found"] for r in decontaminate.find_leaks(docs, items).collect()}
    assert [(s["first"], s["last"]) for s in found[1]["spans"]] == [(1, 12)] and found[1]["items"] == ["1"]
    assert found[2]["items"] == ["2"] and not found[3]["spans"] and found[4]["n_words"] == 0
    cut = {r["doc_id"]: r["text"] for r in decontaminate.remove_leaks(docs, items).collect()}
    assert cut == {1: "before, after", 2: "a here", 3: "q1 q2 q3", 4: None}


def test_items_with_single_words_changed_are_cut(documents, monkeypatch):
    # Made-up item of 100 words; the copy has every tenth word changed.
    item = [f"w{i}" for i in range(100)]
    copy = " ".join("changed" if i % 10 == 9 else w for i, w in enumerate(item))
    quotes = " ".join(f"{' '.join(item[k:k + 6])} own words stand here {k}" for k in range(0, 90, 10))
    docs = documents([(1, f"Before it. {copy} And after."), (2, quotes)])
    items = docs.sparkSession.createDataFrame([("1", " ".join(item)), ("2", "another item")], "item_id string, text string")
    for block_words in (decontaminate.BLOCK_WORDS, 1):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
        cut = {r["doc_id"]: r["text"] for r in decontaminate.remove_leaks(docs, items).collect()}
        assert cut == {1: "Before it. changed And after.", 2: quotes}
        assert not any(r["_found"]["spans"] for r in decontaminate.find_leaks(docs, items).collect())


def test_automaton_matches_brute_force():
    rnd = random.Random(1)
    for _ in range(500):
        n = rnd.choice([2, 3, 4])
        items = [(str(i), rnd.choices([b"a", b"b", b"c"], k=rnd.randint(1, 9))) for i in range(3)]
        words = rnd.choices([b"a", b"b", b"c", b"d"], k=rnd.randint(0, 25))
        hit, leaked = set(), set()
        for name, own in items:
            m = min(n, len(own))
            windows = {tuple(own[i:i + m]) for i in range(len(own) - m + 1)}
            for i in range(len(words) - m + 1):
                if tuple(words[i:i + m]) in windows:
                    hit |= set(range(i, i + m))
                    leaked.add(name)
        spans, found = decontaminate.ItemAutomaton(items, n).scan(words)
        assert ({i for a, b in spans for i in range(a, b + 1)}, found) == (hit, leaked)


@pytest.mark.parametrize("alphabet", ["ab1.@_-+ ", "0123456789. +-()"])
def test_emails_and_addresses_match_plain_patterns(alphabet):
    rnd = random.Random(2)
    for _ in range(5000):
        text = "".join(rnd.choices(alphabet, k=rnd.randint(0, 40)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m[0].split("."))]
        found = private.fixed_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == emails
        assert [s[1:] for s in found if s[0] == "ip"] == ips


def test_labels_are_learnt_and_data_masked(documents):
    # Made-up credentials: four of a known shape teach the label of the fifth.
    known = [(i, f"note apikey={i:04d}abcdef0123456789abcdef{i:04d} end") for i in range(4)]
    docs = documents([*known, (9, "note apikey=plainword end, size=123456"), (10, None)])
    masked = {r["doc_id"]: r["text"] for r in private.mask_private(docs).collect()}
    assert masked[9] == "note apikey=[SECRET] end, size=123456" and masked[10] is None


def test_rare_labels_are_learnt_among_many_values(documents):
    # Made-up credentials: four values of one label among 8,000 harmless ones.
    known = [(i, f"passport_key={i:04d}abcdef0123456789abcdef{i:04d}") for i in range(3)]
    sizes = [(i, " ".join(f"size=item{i}x{k}" for k in range(200))) for i in range(100, 140)]
    docs = documents([*known, *sizes, (9, "passport_key=plainword size=123456"), (9, "passport_key=plainword size=123456")])
    masked = [r["text"] for r in private.mask_private(docs).where("doc_id = 9").collect()]
    assert masked == ["passport_key=[SECRET] size=123456"] * 2


def test_long_secrets_are_masked_whole(documents):
    # Made-up credentials: four keys of 1,000 characters that begin alike.
    docs = documents([(i, f"token={'0123456789abcdef' * 62}abcdef{i:02d} end") for i in range(4)]
                     + [(9, f"token={'Zz-' * 333}Z end")])
    assert {r["text"] for r in private.mask_private(docs).collect()} == {"token=[SECRET] end"}


def test_values_stated_in_a_sentence_and_checksums(documents):
    # Made-up credentials and checksums.
    hexed = lambda i: f"{i:04d}abcdef0123456789abcdef{i:04d}"
    docs = documents([(i, f"passcode={hexed(i)} commit {hexed(i)} sha256: {hexed(i)}") for i in range(4)]
                     + [(9, "My passcode is tiger77. The size is 12345. This is fine."), (10, f"key {hexed(5)}")])
    masked = {r["doc_id"]: r["text"] for r in private.mask_private(docs).collect()}
    assert masked[9] == "My passcode is [SECRET]. The size is 12345. This is fine." and masked[10] == "key [SECRET]"
    assert masked[1] == f"passcode=[SECRET] commit {hexed(1)} sha256: {hexed(1)}"


def test_labels_with_few_identifiers_are_not_learnt(documents):
    # Made-up addresses and keys. Values behind "key" are good for "code" too, but none is for "contact".
    keys = [f"{i:04d}abcdef0123456789abcdef{i:04d}" for i in range(4)]
    docs = documents([(i, f"contact: user{i}@mail.example") for i in range(5)]
                     + [(i, f"contact: reception{i}") for i in range(10, 25)]
                     + [(i, f"key={k} key=plainword{i} code=plainword{i}") for i, k in enumerate(keys, 30)]
                     + [(i, f"key={k}") for i, k in enumerate((k[::-1] for k in keys), 40)])
    masked = {r["doc_id"]: r["text"] for r in private.mask_private(docs).collect()}
    assert masked[0] == "contact: [EMAIL]" and masked[10] == "contact: reception10"
    assert masked[30] == "key=[SECRET] key=[SECRET] code=[SECRET]"
