"""Exact copies, near copies and repeated strings against brute force."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import xxhash

from tests_support import by_id
from tickwise.llm import components, exact_dedup, repeats, simhash, suffixes


def test_exact_copies(spark, odd_docs, no_docs):
    got = by_id(exact_dedup.exact_copies(spark, odd_docs))
    bodies = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in odd_docs.collect()}
    for i, body in bodies.items():
        same = [k for k, other in bodies.items() if other == body]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(same), len(same), i == min(same))
        assert got[i].text_sha256 == sha256(body.encode()).hexdigest()
    assert exact_dedup.exact_copies(spark, no_docs).count() == 0


def test_directory_doubles_until_buckets_fit():
    counts = {0: 5, 1: 5, 2: 1, 7: 2}
    directory = exact_dedup.split_buckets(counts, 5, 3)
    assert len(directory) == 8 and directory == sorted(directory)
    held = Counter()
    for value, bucket in enumerate(directory):
        held[bucket] += counts.get(value, 0)
    assert max(held.values()) <= 5
    assert exact_dedup.split_buckets({0: 100}, 5, 3) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_dedup.split_buckets({}, 5, 3) == [0]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick brown fox jumps over the quick brown dog"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == want
    assert simhash.fingerprint(b"one", 3) % (1 << 64) == xxhash.xxh64_intdigest("one", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0


def test_ball_links_connect_what_is_within_the_bound(spark):
    rng = random.Random(5)
    prints = [0, 1 << 63, 3 << 62]
    for _ in range(12):
        base = rng.getrandbits(64)
        prints += [base, base ^ 1 << rng.randrange(64), base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64), base ^ 7]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.ball_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2)
    got = {r.node: r.root for r in components.connected_components(spark, links).collect()}
    root = {p: p for p in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) % (1 << 64)).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert {p: got.get(p, p) for p in signed} == root


def test_long_chains_close_in_few_passes(spark, monkeypatch):
    order = random.Random(1).sample(range(400), 400)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (1001, 1000), (1000, 1001)], "a long, b long")
    passes, write = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda *args: passes.append(args) or write(*args))
    got = {r.node: r.root for r in components.connected_components(spark, links).collect()}
    assert got == {n: 0 for n in range(400)} | {1000: 1000, 1001: 1000}
    assert len(passes) <= 2 + 12


def test_near_copies_of_odd_documents(spark, odd_docs, no_docs):
    got = by_id(simhash.near_copies(spark, odd_docs))
    assert [got[i].component_id for i in (0, 1, 2)] == [0, 0, 0]
    assert [got[i].component_id for i in (3, 4, 5)] == [3, 3, 3]
    assert got[8].component_id == 7 and got[0].fingerprint == "0" * 16
    assert simhash.near_copies(spark, no_docs).count() == 0


def test_suffix_arrays_and_common_prefixes(monkeypatch):
    rng = random.Random(2)
    for trial in range(400):
        monkeypatch.setattr(suffixes, "BUCKETS", rng.choice([2, 3, 4096]))
        s = np.array([rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 40))] + [0], dtype=np.uint8)
        array = suffixes.suffix_array(s)
        assert array.tolist() == sorted(range(len(s)), key=lambda i: bytes(s[i:]))
        before, shared = suffixes.common_prefixes(s, array)
        for a, b in zip(array, array[1:]):
            common = next((n for n, (x, y) in enumerate(zip(s[a:], s[b:])) if x != y), 0)
            assert (before[b], shared[b]) == (a, common)


def brute_force(texts):
    """For each text, a flag for every byte that a repeated 200-byte string covers."""
    places = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    flags = [bytearray(len(t)) for t in texts]
    for text, flag in zip(texts, flags):
        for i in range(len(text) - 199):
            if places[text[i:i + 200]] > 1:
                flag[i:i + 200] = b"\1" * 200
    return flags


def test_repeats_equal_brute_force(spark, no_docs):
    rng = random.Random(9)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(430))
    noise = lambda n: "".join(rng.choice("ijklmnöp ") for _ in range(n))
    texts = [noise(n) + passage[a:b] + noise(n) for n, a, b in ((50, 0, 430), (7, 0, 430), (0, 100, 299), (300, 100, 301), (9, 30, 260))]
    texts += [None, "", "x" * 199, "y" * 201, passage + noise(40) + passage, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    for options in ({}, {"shard_bytes": 1}, {"crowd": 0}):
        got = by_id(repeats.without_repeats(spark, docs, keep_bytes=True, **options))
        for i, (text, flag) in enumerate(zip(data, brute_force(data))):
            kept = bytes(b for b, f in zip(text, flag) if not f)
            spans = len([s for s in bytes(flag).split(b"\0") if s])
            assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(text), sum(flag), spans, kept)
            assert got[i].kept_sha256 == sha256(kept).hexdigest()
    assert repeats.without_repeats(spark, no_docs).count() == 0
