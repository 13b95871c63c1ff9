"""Ranked search, token counts and spelling variants against plain versions."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tests_support import by_id
from tickwise.llm import lexical_search, spelling, token_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(texts, query, k):
    """The ``k`` best ids by scoring every text."""
    counts = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    n, total = len(counts), sum(c.total() for c in counts.values())
    held_by = Counter(t for c in counts.values() for t in c)
    scores = []
    for i, c in counts.items():
        m = 100 - 75 + 75 * c.total() * n // total
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held_by[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in terms(query) if c[t])
        scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k] if s]


def test_search_equals_scoring_every_document(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = {i: " ".join(rng.choices(words, [1 / (j + 1) for j in range(300)], k=rng.choice([1, 5, 40, 700])))
             for i in range(400)}
    texts |= {1000 + i: texts[7] for i in range(60)} | {2000 + r.doc_id: r.text for r in odd_docs.collect()}
    docs = spark.createDataFrame([(t, "x", i) for i, t in texts.items()], "text string, score string, doc_id long")
    asked = [(i, " ".join(rng.choices(words, k=12)), 1) for i in range(20)]
    asked += [(50, texts[7], 1), (51, "W3 w3, w3?", 1), (52, "nowhere", 1), (53, None, 1), (54, "", 1), (55, "alpha1 日本語", 1), (None, "w1", 1)]
    queries = spark.createDataFrame(asked + asked[:2], "item_id long, text string, doc_id int")
    for queries_a_pass in (4096, 9):
        monkeypatch.setattr(lexical_search, "PASS_QUERIES", queries_a_pass)
        got = defaultdict(list)
        for r in lexical_search.search(spark, docs, queries).orderBy("item_id", "rank").collect():
            got[r.item_id].append((r.doc_id, r.score))
            assert r.rank == len(got[r.item_id])
        assert got == {i: want for i, text, _ in asked if i is not None and (want := ranked(texts, text, 10))}
    assert lexical_search.search(spark, no_docs, queries).count() == 0
    assert lexical_search.search(spark, docs, queries.limit(0)).count() == 0


def test_repeated_documents_rank_each(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a"), (None, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert [(r.doc_id, r["rank"]) for r in lexical_search.search(spark, docs, queries).collect()] == [(1, 1), (1, 2)]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(spark, odd_docs, no_docs, tokenizer_path):
    rng = random.Random(8)
    texts = ["<|endoftext|> x<|endoftext|>", " " * 300 + "x", "a" * 1000, "\n\n  'sabc 'll don't''s we'reabc 're's", "日本語のテキスト" * 200]
    texts += ["".join(rng.choices("ab'srel \n\t1.é日! \x1c\x85", k=rng.randint(1, 300))) for _ in range(500)]
    texts += ["".join(chr(rng.choice([rng.randint(0, 767), rng.randint(0xE000, 0x10FFFF)])) for _ in range(80)) for _ in range(100)]
    docs = odd_docs.select("doc_id", "text", "score").union(
        spark.createDataFrame([(100 + i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score long"))
    library = Tokenizer.from_file(tokenizer_path)
    got = by_id(token_counts.count_tokens(docs, tokenizer_path))
    for r in docs.collect():
        want = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert (got[r.doc_id].n_tokens, got[r.doc_id].over_limit) == (want, want > 512), r.text
        assert got[r.doc_id].n_bytes == len((r.text or "").encode())
    assert token_counts.count_tokens(no_docs, tokenizer_path).count() == 0


def test_long_texts_are_counted_in_pieces(tokenizer_path, monkeypatch):
    library = Tokenizer.from_file(tokenizer_path)
    counts = token_counts.Counter(library.to_str(), token_counts.character_classes(library))
    text = "Some words, 12 of them;  and\n more  "
    monkeypatch.setattr(token_counts, "PIECE", 50)
    monkeypatch.setattr(token_counts, "KEPT_STATES", 10)
    assert counts.count([text * 40, "", text * 3]).tolist() == [len(library.encode(text * n).ids) for n in (40, 0, 3)]


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter parts two words."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[shared + (len(a) >= len(b)):] == b[shared + (len(b) >= len(a)):]


def grouped(counts):
    """The expected rows by comparing each two words."""
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[word] = form, n, len(near), counts[form] if form else None
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return {w: (form, root(w), *rest) for w, (form, *rest) in rows.items()}


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    rng = random.Random(6)
    made = {"".join(rng.choices("abé", k=rng.randint(3, 8))) for _ in range(500)} | {"aaaaa", "aaaaaa", "aaaaaaa", "ñandú", "ÿÿÿÿÿ"}
    occurrences = [(w, 1) for w in sorted(made) for _ in range(rng.choice([1, 2, 3, 4, 9, 40, 200]))] + [(None, 1), ("", 1)] * 3
    words = spark.createDataFrame(occurrences, "word string, n int")
    counts = {w: n for w, n in Counter(w for w, _ in occurrences).items() if w and len(w) >= 5 and n >= 3}
    got = by_id(spelling.group_variants(spark, words), "word")
    assert {w: (r.form, r.root, r.n, r.n_near, r.form_n) for w, r in got.items()} == grouped(counts)
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = sorted((r.word, r.near) for r in spelling.near_words(vocabulary, shard_words=40).collect())
    assert pairs == sorted((a, b) for a in counts for b in counts if one_edit(a, b))
    assert spelling.group_variants(spark, words.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark, odd_docs):
    docs = spark.createDataFrame([(1, "It's ÉPÉE-Épée x2y"), (2, None), (3, "日本")], "doc_id long, text string")
    assert [r.word for r in spelling.words_of(docs).collect()] == ["it", "s", "ÉpÉe", "Épée", "x", "y"]
