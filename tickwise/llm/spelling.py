"""Spelling variants: words one edit apart, found through FM-indexes of the vocabulary.

An edit leaves the first or the second half of a word as it is. The search
matches that half exactly and goes on across the other, where it allows one error.
It runs from the start of the word to its end over an index of the words, and from
the end to the start over an index of the words reversed, so that either half can
come first. Each step narrows an interval of suffix ranks; the delimiters around
the words keep matches whole.

The vocabulary is spread over shards by the two letters from which a search sets
out, since these match exactly. Shards of many words are split further, and each
part of the words meets each part of the index.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.llm.suffixes import suffix_array

LETTERS = r"[A-Za-zÀ-ÿ]+"
# The shortest words grouped, in letters, and the least number of times they occur.
LEAST_LETTERS, LEAST_COUNT = 5, 3
SHARD_WORDS = 20_000
END, DELIMITER = 0, 1


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, A-Z lower-cased; null texts have none."""
    found = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase))


class WordIndex:
    """An FM-index of distinct words, for searches from their first letter to their last."""

    def __init__(self, words: list[str]):
        # The index extends matches to the left, so it holds the words reversed.
        order = sorted(range(len(words)), key=lambda i: words[i][::-1])
        self.order = np.array(order)
        self.letters = sorted(set().union(*words))
        self.codes = {c: i + DELIMITER + 1 for i, c in enumerate(self.letters)}
        text = [DELIMITER, *(code for i in order for code in (*map(self.codes.get, reversed(words[i])), DELIMITER)), END]
        text = np.array(text, dtype=np.int64)
        array = suffix_array(text)
        self.size = len(text)
        before = text[array - 1]
        # The places of each symbol in the transformed text, in order: their number up to a rank gives the next interval.
        self.places = np.sort(before * (self.size + 1) + np.arange(self.size))
        self.delimited = np.array([1, 1 + np.count_nonzero(text == DELIMITER)])

    def extend(self, interval: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The rank intervals (rows of two) after one more symbol each."""
        return np.searchsorted(self.places, codes[:, None] * (self.size + 1) + interval)

    def near(self, words: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a number in ``words`` and that of an indexed word one edit away.

        The first ``exact`` letters of each word must match; the edit comes after them. A pair may repeat.
        """
        longest = max(map(len, words)) + 1
        unknown = len(self.letters) + DELIMITER + 1
        codes = np.full((len(words), longest), DELIMITER, dtype=np.int64)
        for i, word in enumerate(words):
            codes[i, :len(word)] = [self.codes.get(c, unknown) for c in word]
        lengths, exact = np.array([*map(len, words)]), np.array(exact)
        letters = np.arange(DELIMITER + 1, unknown)
        found = []
        # Words without an error so far, and those with one.
        right, rights = np.arange(len(words)), np.repeat([self.delimited], len(words), axis=0)
        wrong, wrongs = right[:0], rights[:0]
        for place in range(longest):
            # Errors made here: a letter more, another letter, or a letter less.
            may = exact[right] <= place
            at, start = right[may], rights[may]
            guess = np.tile(letters, len(at))
            owner, reached = np.repeat(at, len(letters)), self.extend(np.repeat(start, len(letters), axis=0), guess)
            held = reached[:, 0] < reached[:, 1]
            guess, owner, reached = guess[held], owner[held], reached[held]
            inside = lengths[at] > place
            other = (guess != codes[owner, place]) & (lengths[owner] > place)
            later = [(owner[other], reached[other]), (at[inside], start[inside])]
            # One more letter of each word, or the delimiter after its last one.
            wrong, wrongs = np.append(wrong, owner), np.concatenate([wrongs, reached])
            wrongs = self.extend(wrongs, codes[wrong, place])
            held = wrongs[:, 0] < wrongs[:, 1]
            done = held & (lengths[wrong] == place)
            found.append((wrong[done], self.order[wrongs[done, 0] - self.delimited[0] - 1]))
            held &= ~done
            wrong = np.concatenate([wrong[held], *(o for o, _ in later)])
            wrongs = np.concatenate([wrongs[held], *(r for _, r in later)])
            rights = self.extend(rights, codes[right, place])
            held = (rights[:, 0] < rights[:, 1]) & (lengths[right] > place)
            right, rights = right[held], rights[held]
        return np.concatenate([f for f, _ in found]), np.concatenate([w for _, w in found])


def near_words(vocabulary: DataFrame, least_letters: int = LEAST_LETTERS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two words of ``vocabulary`` (word, n) that are one edit apart."""
    start = min(2, least_letters // 2)
    sides = vocabulary.select("n", F.explode(F.array(
        F.struct(F.lit(False).alias("back"), "word"),
        F.struct(F.lit(True).alias("back"), F.reverse("word").alias("word")))).alias("side")).select("n", "side.*")
    shards = 1 + 2 * vocabulary.count() // shard_words
    keyed = sides.withColumn("shard", F.pmod(F.xxhash64("back", F.substring("word", 1, start)), F.lit(shards)))
    parts = keyed.groupBy("back", "shard").agg(F.ceil(F.count(F.lit(1)) / shard_words).cast("int").alias("parts"))
    held = keyed.join(parts, ["back", "shard"]).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    dealt = held.select("back", "shard", "word", "n", F.explode(F.concat(
        F.transform(others, lambda p: F.struct(F.lit(True).alias("indexed"), F.col("part").alias("index"), p.alias("asked"))),
        F.transform(others, lambda p: F.struct(F.lit(False).alias("indexed"), p.alias("index"), F.col("part").alias("asked")))
    )).alias("to")).select("back", "shard", "word", "n", "to.*")

    def run(group: pa.Table) -> pa.Table:
        indexed = group.column("indexed").to_numpy()
        words, back = np.array(group.column("word").to_pylist(), dtype=object), group.column("back")[0].as_py()
        held, asked = words[indexed].tolist(), words[~indexed].tolist()
        names = ["word", "near", "near_n"]
        if not held or not asked:
            return pa.Table.from_arrays([pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.int64())], names)
        # The middle letter of a word counts to its second half.
        which, near = WordIndex(held).near(asked, [(len(w) + back) // 2 for w in asked])
        way = -1 if back else 1
        return pa.Table.from_arrays([pa.array([asked[i][::way] for i in which.tolist()], pa.string()),
                                     pa.array([held[i][::way] for i in near.tolist()], pa.string()),
                                     pa.array(group.column("n").to_numpy()[indexed][near], pa.int64())], names)
    return (dealt.groupBy("back", "shard", "index", "asked").applyInArrow(run, "word string, near string, near_n long")
            .distinct())


def roots_of(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``forms`` (word, form) from word to word ends.

    Each pass doubles the number of steps taken. Forms must not go in circles.
    """
    roots = materialize(spark, forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("top"))
        step = materialize(spark, roots.join(above, "root", "left").select("word", F.coalesce("top", "root").alias("root"),
                                                                           F.col("top").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_variants(spark: SparkSession, words: DataFrame, least_letters: int = LEAST_LETTERS,
                   least_count: int = LEAST_COUNT) -> DataFrame:
    """Each distinct word with its usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has a row for each occurrence of a ``word``; null, short and rare ones
    are left out. Two words are near if one inserted, deleted or replaced letter
    parts them. The near word with the most occurrences (then the first in
    code-point order) is a word's form if it has twice as many, and ``root`` is
    where following forms ends. An empty table gives no rows; other columns are not read.
    """
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(spark, counts.where(F.col("n") >= least_count), "vocabulary")
    best = near_words(vocabulary, least_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    formed = materialize(spark, vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = roots_of(spark, formed.where("form IS NOT NULL").select("word", "form"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
