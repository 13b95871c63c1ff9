"""Odd documents made up for the tests: nulls, blanks, repeats, ties, long texts and clashing column names."""

import random

import pytest

LONG = " ".join(random.Random(3).choice(["alpha", "beta", "gamma", "delta", "épée", "zeta"]) + str(i % 97) for i in range(30_000))
TEXTS = [None, "", "  \n\t", "One two  three four.", "one two three four.", "One two\nthree four.", "日本語 テスト ▁ 🎉", LONG,
         LONG + " end", "a" * 450, "b" * 199, "b" * 199]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """``doc_id``, ``text`` and columns named like results."""
    rows = [(i, t, "en" if i % 2 else None, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long, fingerprint string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
