"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams in order. A document's
profile is compared with each language's: every n-gram adds the difference
between its two ranks, or the profile length where the language lacks it. The
language with the smallest sum wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.documents import fold, map_texts

PROFILE = 300
UNKNOWN = "und"
CHAR_BITS = np.uint64(21)
SPACE = np.uint64(32)
# Codes that a task gathers before it adds equal ones up.
GATHERED = 4_000_000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: bytes | None) -> np.ndarray:
    """Codes of the 1- to 3-grams of the lower-cased words, a space on either side of each word.

    A code is the n-gram's code points, 21 bits each. No n-gram spans two words.
    """
    chars = np.frombuffer(f" {(text or b'').decode().lower()} ".encode("utf-32-le"), dtype="<u4")
    a = np.where(letters()[chars], chars, 32).astype(np.uint64)
    word = a != SPACE
    pairs = (a[:-1] << CHAR_BITS) | a[1:]
    triples = (pairs[:-1] << CHAR_BITS) | a[2:]
    return np.concatenate([a[word], pairs[word[:-1] | word[1:]], triples[word[1:-1]]])


def ranked(codes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent codes in order; equal counts go by code."""
    return codes[np.lexsort((codes, -counts))[:length]]


def language_profiles(docs: DataFrame, length: int = PROFILE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams in order, counted over all of ``docs`` (text, lang)."""
    def run(batches):
        held: dict[str, list[np.ndarray]] = {}
        size: dict[str, int] = {}

        def totals(lang, parts):
            codes, counts = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()),
                                               pa.array(codes.astype(np.int64)), pa.array(counts)],
                                              names=["lang", "code", "n"])
        for batch in batches:
            for text, lang in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist()):
                held.setdefault(lang, []).append(codes := ngrams(text))
                size[lang] = size.get(lang, 0) + len(codes)
                if size[lang] > GATHERED:
                    yield totals(lang, held.pop(lang))
                    size[lang] = 0
        for lang, parts in held.items():
            yield totals(lang, parts)

    counts = (docs.where("lang IS NOT NULL").select("text", "lang").mapInArrow(run, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], length: int = PROFILE) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``.

    ``score`` is 0 when the two nearest languages are equally far and nears 1
    as the winner's distance goes to 0. Equal distances go to the first language
    in alphabetical order. A text without a letter is ``und`` with score 0.
    """
    def per_task():
        names = sorted(profiles)
        known = np.array(sorted({c for p in profiles.values() for c in p}), dtype=np.uint64)
        ranks = np.full((len(names), len(known) + 1), -1, dtype=np.int64)
        for row, name in zip(ranks, names):
            row[np.searchsorted(known, np.array(profiles[name], dtype=np.uint64))] = np.arange(len(profiles[name]))

        def one(text):
            codes = ngrams(text)
            if not len(codes) or not names:
                return UNKNOWN, 0.0
            top = ranked(*np.unique(codes, return_counts=True), length)
            at = np.searchsorted(known, top)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
            theirs = ranks[:, at]
            apart = np.where(theirs < 0, length, np.abs(theirs - np.arange(len(top)))).sum(axis=1)
            best = int(apart.argmin())
            second = np.delete(apart, best).min() if len(names) > 1 else length * len(top)
            return names[best], float(1 - apart[best] / second) if second else 0.0

        def rows(texts):
            found = [one(t) for t in texts]
            return {"lang_pred": [n for n, _ in found], "score": [s for _, s in found]}
        return rows
    return map_texts(docs, per_task, "lang_pred string, score double")


def predicted_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document (doc_id, text, lang).

    Documents in the held-out fold and those without a ``lang`` are not learned
    from. Null texts and texts without a letter are ``und``. Repeated rows count
    and are returned each; with nothing to learn from, all texts are ``und``.
    """
    out = fold(F.col("doc_id"), folds) == held_out
    profiles = language_profiles(docs.where(~out))
    return (identify(docs.select("doc_id", "text"), profiles)
            .select("doc_id", out.alias("held_out"), "lang_pred", "score"))
