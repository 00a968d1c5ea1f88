"""Token files, piece ids, page texts, urls and chats on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa

from callsight.llm import chat, html_text, pieces, token_files, urls


def test_token_files_hold_the_ids(spark, documents, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    encoder = token_files.byte_bpe_encoder(open(path, "rb").read())
    texts = [(1, "the the word\n \nnext"), (2, None), (3, "x" * 300 + "  y"), (4, " é 's \t z "),
             # Made up: the text of an added token inside a document.
             (5, "one <|endoftext|> two three"), (6, "one<|endoftext|>")]
    index = token_files.write_token_files(documents(texts), encoder, str(tmp_path / "t"), length=8)
    rows = index.mapInArrow(token_files.document_ids(str(tmp_path / "t")),
                            "file string, part long, doc_id long, at long, n_tokens long, ids_crc32 long").collect()
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    assert {r["doc_id"]: (r["n_tokens"], r["ids_crc32"]) for r in rows} == {
        i: (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in expected.items()}


def test_word_store_gives_the_ids_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        encoder = token_files.byte_bpe_encoder(file.read())
    rnd = random.Random(3)
    for k in range(5000):
        if k % 10 == 0:
            encoder.older, encoder.known = encoder.known, {}
        text = "".join(rnd.choices(" \n\tab\u00e9.,1'\u3000\u00a0", k=rnd.randint(0, 12)))
        assert encoder.ids(text).tolist() == encoder.whole(text).tolist(), repr(text)


def test_words_are_encoded_once_whatever_follows_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        encoder = token_files.byte_bpe_encoder(file.read())
    encoder.ids("an international word")
    encode, seen = encoder.encode, []
    encoder.encode = lambda text: seen.append(text) or encode(text)
    for text in ("an international, word", "an international.\nWord", "an international's word", "an international"):
        assert encoder.ids(text).tolist() == encode(text)
    assert seen and not any("international" in text for text in seen)


def test_texts_looked_up_together_get_the_ids_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        encoder = token_files.byte_bpe_encoder(file.read())
    rnd = random.Random(4)
    # Made up for the test: control characters and an added token among letters and punctuation.
    parts = [*" " * 12, "\n", "\t", "\x1c", "\u3000", "'", "'s", "\u2019", "The", "b", "\u00e9", "e\u0301", "\u043f", "\u03a3",
             "\u4e2d", "\u3002", "\u00b2", "\u00aa", "\u00d7", "42", ",", ".", "\u2026", "_", "-", "\x00", "~", "<|endoftext|>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.all_ids(texts), strict=True):
        assert ids.tolist() == encoder.whole(text).tolist(), repr(text)


def test_chunked_encoding_equals_the_library(documents):
    import sentencepiece
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rnd = random.Random(5)
    parts = ["the", "international", "er", "en", "é", "①", "123", " ", "  ", "\n", "tion", "function"]
    texts = [(i, "".join(rnd.choices(parts, k=rnd.randint(1, 40)))) for i in range(60)] + [(99, None), (98, "")]
    for r in pieces.encode_documents(documents(texts), model, chunk=30).collect():
        assert r["_ids"] == library.encode(r["text"] or "") and r["_decoded"] == (r["text"] or "")


def test_page_text_without_template(spark):
    page = ("<html><head><title>t</title></head><body><div>Our site</div><nav>Menu</nav><article><h1>Head {0}</h1>"
            "<p>One &amp; <b>two</b><br>three<p>Same</p></article><div class='comments'>Nice</div></body>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)] + [(7, None, None), (8, "http://b.example/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, "page_id").collect()}
    assert found == {i: f"Head {i}\n\nOne & two three\n\nSame" for i in range(5)} | {7: "", 8: ""}


def test_templates_are_counted_by_different_texts(spark):
    page = "<body><div>Our site</div><script>track({1})</script><div><p>Story {0}</p></div></body>"
    # One host holds many copies of a page, the other three captures that differ in a script only.
    rows = [(0, "http://a.example/x", page.format(0, 0))] * 600 + [
        (i, f"http://a.example/{i}", page.format(i, i)) for i in range(1, 4)] + [
        (i, "http://b.example/x", page.format("b", i)) for i in range(4, 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_text.extract_text(pages, "page_id").collect()
    assert len(found) == len(rows)
    assert {(r["page_id"], r["text"]) for r in found} == {(i, f"Story {i}") for i in range(4)} | {
        (i, "Our site\n\nStory b") for i in range(4, 7)}


def test_only_whole_names_drop_elements():
    text = lambda html: html_text.parse(html).text(set())
    assert text('<main class="has-sidebar"><p>Text</p></main>') == "Text"
    assert text('<div class="content with-sidebar"><p>Text</p></div>') == "Text"
    assert text('<article><p class="share-price">Price</p><section id="related-work">Work</section></article>') == "Price\n\nWork"
    assert text('<div class="big sidebar"><p>Side</p></div><div class="sidebar"><main class="ad">Text</main></div>') == "Text"


def test_marked_parts_go_and_the_article_stays():
    text = lambda html: html_text.parse(html).text(set())
    assert text('<form id="aspnet"><nav>Menu</nav><article><p>Text</p></article><input></form>') == "Text"
    assert text('<form><header>Site</header><p>Text</p></form><form><label>Mail</label><button>Send</button></form>') == "Text"
    assert text('<p>One <span class="ad">Buy <b>now</b></span>two<script>x("<p>")</script> three <button>Like</button>four</p>') == "One two three four"
    assert text('<p>One <span class="ad">Buy</p><p>Two</p>') == "One\n\nTwo"
    assert text('<a class="ad"><div>Buy</div><div>now</div></a><p>Text</p>') == "Text"
    assert text('<article>Text</article><ol class="comment-list"><li><article class="comment-body">Nice</article></ol>') == "Text"
    assert text('<p>Text</p><div class="comment">Nice</div><div id="cookie-notice">We</div><div id="cookie-recipe">Bake</div>') == "Text\n\nBake"
    assert text('<pre>f() <span class="token comment"># why</span></pre>') == "f() # why"
    assert text('<article>Text</article><aside><article>Teaser</article></aside>') == "Text"
    assert text('<aside><article>Text</article></aside>') == "Text"


def test_headings_that_a_few_pages_share_stay(spark):
    heading = lambda i: "Introduction" if i < 3 else "Summary" if i < 6 else f"Part {i}"
    rows = [(i, "http://a.example/x", f"<body><div>Our site</div><div class=text><h2>{heading(i)}</h2><p>Story {i}</p></div>")
            for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, "page_id").collect()}
    assert found == {i: f"{heading(i)}\n\nStory {i}" for i in range(40)}


def test_url_rules_reviewed_and_mined(spark):
    bad = [(i, f"http://www.cheap-pills{i % 3}.example.org/cheap/{i}") for i in range(60)]
    good = [(i, f"http://news{i % 5}.example.org/a/{i}") for i in range(100, 300)]
    labelled = spark.createDataFrame([(u, i < 100) for i, u in bad + good], "url string, blocked boolean")
    pages = spark.createDataFrame([(1, "http://x.example.org/cheap/new"), (2, "http://news1.example.org/a/b"), (3, None),
                                   (4, "http://WWW.example.com/en/1"), (5, "http://a.net/fr/x"), (6, "nothing")],
                                  "page_id long, url string")
    rows = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, labelled, urls.REVIEWED, "page_id").collect()}
    assert rows == {1: (None, "block"), 2: (None, "allow"), 3: (None, "allow"), 4: ("www.example.com/en/", "allow"),
                    5: ("net/fr/", "block"), 6: (None, "allow")}


def test_chats_read_back(spark):
    # Made-up turns with control strings and repeated roles.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "user", "<\\/s> [NEXT]"), (1, 2, "assistant", "yes[ROLE]"),
            (1, 3, "assistant", None), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r["conv_id"]: r for r in chat.parse_conversations(chat.format_conversations(turns)).collect()}
    assert [(t["role"], t["text"]) for t in read[1]["turns"]] == [(r, t or "") for _, _, r, t in rows[:4]]
    assert read[1]["loss_texts"] == ["yes[ROLE]", ""] and read[1]["formatted"].count("<s>") == 2
    assert [(t["role"], t["text"]) for t in read[2]["turns"]] == [("", "")]


def test_only_possible_path():
    matrices = pa.array([[[{"enter": -1, "leave": 64}, {"enter": -1, "leave": 65}], [{"enter": 64, "leave": 128}]]])
    assert pieces.only_path(matrices).to_pylist() == [[-1, 64, 128]]
