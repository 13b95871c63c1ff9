"""Scores, languages, passages, tokens, shards, page texts and revisits on small made-up rows."""

import os
import random
import time
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests_support import by_id
from tickwise.llm import decontaminate, language, main_text, revisits, sentencepiece_dropout, sharding, toxicity

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_toxic_words_are_learned(spark, odd_docs, no_docs):
    rng = random.Random(4)
    words = ["table", "river", "window", "garden", "letter", "winter", "market", "silver"]
    rows, labels = [], []
    for i in range(300):
        text = [rng.choice(words) for _ in range(rng.randint(5, 60))]
        if i % 3 == 0:
            text.insert(rng.randrange(len(text)), "blockhead")
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    got = by_id(toxicity.toxic_scores(spark, docs, labels))
    held = [r for r in got.values() if r.held_out]
    assert held and all(r.held_out == (crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in held) / len(held) > 0.95
    odd = by_id(toxicity.toxic_scores(spark, odd_docs, labels.where("false")))
    assert len(odd) == odd_docs.count() and all(r.score == 0.5 for r in odd.values())
    assert toxicity.toxic_scores(spark, no_docs, labels).count() == 0


def test_every_word_of_a_large_toxic_vocabulary_counts(spark):
    rng = random.Random(12)
    word = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    common, toxic = [word(5) for _ in range(30)], [word(20) for _ in range(40)]  # made up for the test
    # The rarest toxic word is in 20 texts, the most frequent in 59.
    said = [[w] for n, w in enumerate(toxic, 20) for _ in range(n)]
    texts = [(" ".join(rng.choices(common, k=6) + w), len(w)) for w in said + [[]] * (4 * len(said))]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(texts)], "doc_id long, text string, toxic int")
    weights, intercept = toxicity.fit(spark, rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    new = [" ".join([*rng.choices(common, k=5), w]) for w in toxic + common]
    got = by_id(toxicity.score(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), weights, intercept))
    assert [got[i].score >= 0.5 for i in range(len(new))] == [True] * len(toxic) + [False] * len(common)


def test_languages_of_held_out_documents(spark, odd_docs, no_docs):
    rng = random.Random(6)
    common = {"en": "the and that with this from have which".split(), "de": "der und nicht eine auch über werden sich".split()}
    rows = [(i, " ".join(rng.choices(common[lang], k=12)), lang) for i in range(120) for lang in [("en", "de")[i % 2]]]
    got = by_id(language.predicted_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and any(r.held_out for r in got.values())
    odd = by_id(language.predicted_languages(odd_docs))
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and odd[3].lang_pred == "en"
    assert language.predicted_languages(no_docs).count() == 0


def test_passages_map_to_the_original_text(spark, odd_docs, no_docs):
    asked = "Which of the two éclairs did the old baker sell on Monday morning"
    items = spark.createDataFrame([(2, asked), (10, asked), (3, "Short one?"), (4, None), (5, " ?! ")], "item_id int, text string")
    text = "Ünrelated start. WHICH  of the two éclairs, did the old baker sell? Then a short ONE."
    docs = spark.createDataFrame([(1, text), (2, "which of the two"), (3, None)], "doc_id long, text string")
    for block in (1_000_000, 20):
        found = by_id(decontaminate.contaminated_spans(docs, items, block_bytes=block))
        assert sorted(found[1]["items"]) == ["10", "2", "3"] and found[2].spans == [] and found[3].n_words == 0
        assert sorted(text[s.start:s.end] for s in found[1].spans) == ["WHICH  of the two éclairs, did the old baker sell", "short ONE"]
        assert [r.doc_id for r in decontaminate.clean_documents(docs, items, block_bytes=block).collect()] == [2, 3]
        repeated = docs.where("doc_id = 1").union(docs.selectExpr("1", "text"))
        found = decontaminate.contaminated_spans(repeated, items, block_bytes=block).collect()
        assert sorted(len(r["items"]) for r in found) == [0, 0, 3, 3]
    row = by_id(decontaminate.contamination(docs, items))[1]
    assert (row.n_words, row.n_hit, row.n_items) == (16, 12, 3) and row.items_sha256 == sha256(b"10,2,3").hexdigest()
    assert decontaminate.contamination(odd_docs, items.limit(0)).where("contaminated").count() == 0
    assert decontaminate.contamination(no_docs, items).count() == 0


def test_tokens_without_dropout_are_the_models_own():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    plain = sentencepiece_dropout.Segmenter(Path(MODEL).read_bytes(), dropout=0.0)
    for text in ("Hello  world, it's (so) fine.\n\tYes...", " a ", "日本語 テスト", "x" * 300, " " * 70 + "if", "<s> <0x0A>", "www.e.g. 3.14"):
        assert plain.encode(text).tolist() == library.encode(text)


def test_each_occurrence_of_a_word_draws_its_own_skips():
    model = sentencepiece_dropout.Segmenter(Path(MODEL).read_bytes(), seed=3)
    ids = model.encode(" ".join(["information"] * 2000)).tolist()
    ways = Counter(b"|".join(model.pieces[i] for i in ids).split(b"| "))
    assert len(ways) > 10 and ways.most_common(1)[0][0] == b"information"
    assert abs(np.bitwise_count(model.skips(5, 10_000)).mean() / 64 - sentencepiece_dropout.DROPOUT) < 0.002


def test_dropout_varies_with_the_seed_and_decodes(spark, odd_docs, no_docs):
    first = sentencepiece_dropout.encode(odd_docs, MODEL, seed=1)
    tokens = by_id(first)
    other = by_id(sentencepiece_dropout.encode(odd_docs, MODEL, seed=2))
    assert tokens == by_id(first) and tokens[7].token_ids != other[7].token_ids
    assert all(r.lossless for r in tokens.values()) and tokens[0].token_ids is None and tokens[1].token_ids == []
    texts = by_id(sentencepiece_dropout.decode(first, MODEL))
    assert {i: r.text for i, r in texts.items()} == {r.doc_id: r.text for r in odd_docs.collect()}
    assert sentencepiece_dropout.encode(no_docs, MODEL).count() == 0


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(8)
    sizes = sorted((rng.randint(1, 60) for _ in range(300)), reverse=True)
    free, want = [], []
    for size in sizes:
        fits = [(room, b) for b, room in enumerate(free) if room >= size]
        b = min(fits)[1] if fits else len(free)
        if not fits:
            free.append(100)
        free[b] -= size
        want.append(b)
    assert list(sharding.best_fit(sizes, 100)) == want


def test_shards_are_even_and_keep_groups(spark, odd_docs, no_docs):
    rng = random.Random(7)
    texts = ["hot text"] * 3000 + ["é" * rng.randint(0, 40) + str(i // 2) for i in range(4000)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(sharding.packed_shards(spark, docs, shards=5))
    total, slots, places = defaultdict(int), defaultdict(set), defaultdict(set)
    for i, r in got.items():
        assert r["size"] == len((texts[i] or "").encode()) + 8 and r.text_crc32 == crc32((texts[i] or "").encode())
        total[r.shard] += r["size"]
        slots[r.shard].add(r.slot)
        places[texts[i]].add(r.shard)
    assert len(total) == 5 and max(total.values()) < 1.02 * min(total.values())
    assert sum(map(len, slots.values())) == len(texts) and all(s == set(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for text, p in places.items() if text != "hot text")
    assert sharding.packed_shards(spark, odd_docs).count() == odd_docs.count()
    assert sharding.packed_shards(spark, no_docs).count() == 0


def test_main_text_of_pages(spark):
    # Pages made up for the test.
    page = ("<!DOCTYPE html><html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a>Home</a> <a>News</a></nav>"
            "<div class='ad'>Buy {0} now and save a lot of money today</div>{1}<h1>Head &amp; {0}</h1><p>First <b>bo</b>ld\n line<br>next.<p>"
            "Second {0}.</p>{2}<div class='comments'><p>I like this very much indeed {0}</p></div><footer>&copy; {0}</footer></body>")
    rows = [(i, "u", page.format(f"word{i}", "<article>", "</article>")) for i in range(20)]
    rows += [(20, "u", page.format("x", "", "")), (21, None, None), (22, "u", ""), (23, "u", "<nav>Only menu</nav>"), (24, "u", "a < b &lt; c")]
    got = by_id(main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    for i in range(21):
        word = "x" if i == 20 else f"word{i}"
        assert got[i].text == f"Head & {word}\n\nFirst bold line next.\n\nSecond {word}." and got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (21, 22, 23, 24)] == ["", "", "", "a < b < c"]


def test_asides_within_articles_are_no_main_text(spark):
    # Pages made up for the test.
    page = ("<body><article class='has-sidebar'><header class='entry-header'><h1>Head {0}</h1></header><p>First line {0}.</p>"
            "<div class='advert'>Buy {0} now and save a lot</div><p>Second line {0}.</p>"
            "<div class='comments'><article><p>I like this very much indeed {0}</p></article></div></article></body>")
    rows = [(i, "u", page.format(i)) for i in range(20)]
    got = by_id(main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert all(r.text == f"Head {i}\n\nFirst line {i}.\n\nSecond line {i}." for i, r in got.items())


def test_rare_names_keep_what_was_learned(spark):
    # Pages made up for the test: long articles with ids of their own, and a short block that no list of names has.
    page = "<body>{1}<p>{0}</p>{2}<div class='werbung'>Jetzt {3} kaufen und viel Geld sparen</div></body>"
    rows = [(i, "u", page.format("long text " * 50, f"<article id='post-{i}'>", "</article>", i)) for i in range(30)]
    rows += [(30, "u", page.format("long text " * 50, "", "", 30)), (31, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for names in (1, 10_000):
        got = by_id(main_text.extract(pages, names=names), "page_id")
        assert len(got) == 32 and got[31].text == ""
        assert all(got[i].text == ("long text " * 50).strip() for i in range(31))


def test_revisits_take_the_latest_earlier_response(spark):
    day = 86_400
    tag = lambda t, **more: {"etag": t, **more}
    rows = [
        ("a", "response", "http://www.Example.com/p/?b=2&a=1", 0, tag('"1"', **{"content-length": "5", "date": "0"}), "one"),
        ("b", "response", "https://example.com/p?a=1&b=2", 2 * day, tag('W/"2"'), "two"),
        ("c", "revisit", "example.com:80/p?a=1&b=2#top", day, tag('"1"', **{"content-length": "0", "date": "9"}), None),
        ("d", "revisit", "https://example.com/p?a=1&b=2", 2 * day, tag('"1"'), None),
        ("e", "revisit", "https://example.com/p?a=1&b=2", 9 * day, tag('"2"'), None),
        ("f", "revisit", "https://example.com/p?a=1&b=2", 9 * day, tag('"1"'), None),
        ("g", "revisit", "https://example.com/p?a=1&b=2", 9 * day, {}, None),
        ("h", "revisit", "https://example.com/other", 9 * day, tag('"1"'), None),
        ("i", "revisit", None, 9 * day, None, None)]
    captures = spark.createDataFrame(rows, "record_id string, record_type string, url string, at long, headers map<string,string>, "
                                     "content string").withColumn("captured_at", F.timestamp_seconds("at"))
    got = by_id(revisits.resolve(captures), "record_id")
    assert {i: (r.outcome, r.refers_to, r.content) for i, r in got.items()} == {
        "c": ("resolved", "a", "one"), "d": ("resolved", "a", "one"), "e": ("resolved", "b", "two"), "f": ("changed", "b", None),
        "g": ("unverified", "b", None), "h": ("missing", None, None), "i": ("missing", None, None)}
    assert got["c"].headers == {"etag": '"1"', "content-length": "5", "date": "9"}
    assert revisits.resolve(captures.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001"])
def test_pipeline_keeps_clean_documents_once(spark, data_root, name):
    import corpus_pipeline
    got = by_id(corpus_pipeline.run(spark, f"{data_root}/{name}"))
    assert 0 < len(got) < 200 and all(r.lossless for r in got.values())


def test_article_text_stays_whatever_its_names(spark):
    kept = """<article><h1>Head of it</h1><section id="social-impact"><p>It changed many lives.</p></section>
    <section id="related-work"><p>Others wrote about it.</p></section><p title=it's>Share price <span class="share-price">12</span> up</p>
    <div class="related-links">More like this</div><div class="ad-slot ads">Buy now</div><section id="comments">I liked it</section></article>"""
    html = f"<html><body><nav>Home About</nav>{kept}<footer>All rights</footer></body></html>"
    pages = spark.createDataFrame([(1, "u", html), (2, "u", html + "<a x='" * 200_000)], "page_id long, url string, html string")
    want = "\n\n".join(["Head of it", "It changed many lives.", "Others wrote about it.", "Share price 12 up"])
    assert {r.page_id: r.text for r in main_text.extract(pages).collect()} == {1: want, 2: want}


def test_broken_tags_take_linear_time():
    for broken in ("<a x='" * 170_000, "<p title=it's>x" * 70_000, "<" * 1_000_000):
        began = time.process_time()
        main_text.main_text(broken, {})
        assert time.process_time() - began < 5
