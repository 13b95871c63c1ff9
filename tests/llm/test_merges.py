"""Merge-dropout against a plain scan for the best pair."""

import os
import random

import numpy as np
import pytest

from tickwise.llm.sentencepiece_dropout import SHORT_WORD, Segmenter


@pytest.fixture(scope="module")
def segmenter():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return Segmenter(model.read(), dropout=0.3, seed=5)


def scanned(ranks, word, skipped):
    """The pieces of ``word``: the lowest pair that has not had its turn merges, unless its bit is set."""
    pieces, had, turns = [(i, c) for i, c in enumerate(word)], set(), 0
    while True:
        pairs = [(ranks[a + b], i, k) for k, ((i, a), (_, b)) in enumerate(zip(pieces, pieces[1:]))
                 if a + b in ranks and (i, a, b) not in had]
        if not pairs:
            return [p for _, p in pieces], turns
        _, i, k = min(pairs)
        a, b = pieces[k][1], pieces[k + 1][1]
        if skipped >> turns & 1:
            had.add((i, a, b))
        else:
            pieces[k:k + 2] = [(i, a + b)]
        turns += 1


def test_array_steps_equal_a_plain_scan(segmenter):
    draw = random.Random(3)
    words = [" " * draw.randint(0, 2) + "".join(draw.choices("etaoinshrdl", k=draw.randint(1, SHORT_WORD - 2))) for _ in range(400)]
    words += [" nationalization", " the", "a"]
    skipped = np.array([draw.getrandbits(63) & draw.getrandbits(63) for _ in words], dtype=np.uint64)
    for word, bits, made in zip(words, skipped.tolist(), segmenter.merges.segment(words, skipped)):
        pieces, turns = scanned(segmenter.ranks, word, bits)
        assert made == (b"".join(segmenter.ids[p] for p in pieces), turns)
        assert made == segmenter.segment(word, bits)


def test_a_text_has_the_same_ids_in_any_company(segmenter):
    odd = ["", None, "one two", "x" * 300, "▁ a▁b", "日本語 \U0001f600 abc", "a  b\n\n\t c", "one two"]
    together = segmenter.encode_all(odd)
    segmenter.forget()
    for text, ids in zip(odd, together):
        if text is None:
            assert ids is None
        else:
            assert ids.tolist() == segmenter.encode(text).tolist()
            assert segmenter.decode(ids.tolist()) == text
