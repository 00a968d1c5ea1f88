"""The whole cleaning run on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_steps_follow_each_other(spark, tmp_path):
    item = " ".join(f"q{i}" for i in range(12))
    texts = {i: prose(i) for i in range(40)}
    # Made-up rows: copies, a benchmark passage, an address, junk, and texts that are null, empty or repeated.
    texts |= {100: texts[1], 101: texts[2] + " end", 102: f"{prose(50)} {item} {prose(51)}", 103: prose(52) + " mail a.b@mail.example now",
              104: None, 105: "", 106: "short", 107: "&&& " * 100}
    rows = [(i, t, None if i % 7 == 0 else "en", "web", None, i, "x") for i, t in texts.items()] + [(3, texts[3], "en", "web", None, 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _row int, stays string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    step = docs
    for name, run in corpus_pipeline.STAGES[:-1]:
        step = run(spark, step, str(tmp_path))
        assert step.columns == docs.columns, name
    cleaned = {r["doc_id"]: r["text"] for r in step.collect()}
    assert sorted(cleaned) == [*range(40), 102, 103]
    assert cleaned[102] == f"{prose(50)} {prose(51)}" and cleaned[103].endswith("mail [EMAIL] now")
    ids = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(ids) == sorted(cleaned) and all(r["restored"] and r["n_tokens"] == len(r["ids"]) > 100 for r in ids.values())
