"""Toxicity by a linear classifier over character n-grams.

An n-gram's feature is its presence times its naive Bayes log-count ratio, the
log of how much likelier it is in toxic than in clean documents. Logistic
regression over these features gives the score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.llm.documents import fold, map_texts

SIZES = (4, 5, 6)
HASH_BITS = 20
# Labelled documents that the classifier is fitted on at most, drawn by hash.
SAMPLE_DOCS = 20_000
# N-grams become features if their ratio is this many standard errors from zero.
LEAST_SURE = 4.0
PENALTY = 1e-3
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_slots(text: bytes | None) -> np.ndarray:
    """The hash slot of every character n-gram of the whole lower-cased text, with repeats."""
    chars = np.frombuffer((text or b"").decode().lower().encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    slots, run = [np.zeros(0, dtype=np.int64)], chars
    for size in range(2, max(SIZES) + 1):
        if len(chars) < size:
            break
        run = run[:-1] * MULTIPLIER + chars[size - 1:]
        if size in SIZES:
            slots.append(((run * MULTIPLIER) >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    return np.concatenate(slots)


def wanted_slots(text: bytes | None, wanted: np.ndarray) -> np.ndarray:
    """The distinct n-gram slots of ``text`` that the mask ``wanted`` has."""
    slots = ngram_slots(text)
    return np.unique(slots[wanted[slots]])


def training_sample(docs: DataFrame, labels: DataFrame, sample_docs: int) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of at most ``sample_docs`` labelled documents.

    The labels are drawn by a hash of the id before the join, so the side that
    is broadcast has a fixed bound.
    """
    drawn = (labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_counts(sample: DataFrame) -> DataFrame:
    """``slot``, and the toxic (``p``) and clean (``q``) documents that have it."""
    def run(batches):
        counts = np.zeros((2, 1 << HASH_BITS), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic][np.unique(ngram_slots(text))] += 1
        slots = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[1][slots]), pa.array(counts[0][slots])],
                                         names=["slot", "p", "q"])
    return (sample.select("text", "toxic").mapInArrow(run, "slot long, p long, q long")
            .groupBy("slot").agg(F.sum("p").alias("p"), F.sum("q").alias("q")))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[dict[int, float], float]:
    """The weight of each n-gram slot that counts, and the intercept.

    ``labels`` (doc_id, toxic 0 or 1) must hold the training rows only. With
    one class or none, every text gets the smoothed share of toxic labels.
    """
    sample = materialize(spark, training_sample(docs, labels, sample_docs), "toxicity-sample")
    size = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    flat = {}, math.log((toxic + 1) / (clean + 1))
    if not toxic or not clean:
        return flat
    ratio = F.log((F.col("p") + 1) / (toxic + 2)) - F.log((F.col("q") + 1) / (clean + 2))
    sure = F.abs(ratio) / F.sqrt(1 / (F.col("p") + 1) + 1 / (F.col("q") + 1))
    chosen = (document_counts(sample).select("slot", ratio.alias("ratio"), sure.alias("sure"))
              .where(F.col("sure") >= LEAST_SURE).select("slot", "ratio").toArrow().sort_by("slot"))
    if not chosen.num_rows:
        return flat
    slots, ratios = chosen["slot"].to_pylist(), chosen["ratio"].to_pylist()

    def per_task():
        wanted = np.isin(np.arange(1 << HASH_BITS), slots)
        return lambda texts: {"grams": [wanted_slots(t, wanted).astype(str).tolist() for t in texts]}
    rows = map_texts(sample.select("text", F.col("toxic").cast("double").alias("label")), per_task, "grams array<string>")
    presence = CountVectorizerModel.from_vocabulary([str(s) for s in slots], "grams", "presence").setBinary(True)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="presence", outputCol="features")
    model = (LogisticRegression(regParam=PENALTY, standardization=False, maxIter=50)
             .fit(scaled.transform(presence.transform(rows)).select("label", "features")))
    return {s: r * c for s, r, c in zip(slots, ratios, model.coefficients.toArray().tolist())}, model.intercept


def score(docs: DataFrame, weights: dict[int, float], intercept: float, keep_text: bool = False) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1), or add it: how likely the whole text is toxic."""
    def per_task():
        table = np.zeros(1 << HASH_BITS)
        table[list(weights)] = list(weights.values())
        wanted = table != 0

        def rows(texts):
            sums = np.array([table[wanted_slots(t, wanted)].sum() for t in texts]) + intercept
            return {"score": 1 / (1 + np.exp(-np.clip(sums, -500, 500)))}
        return rows
    return map_texts(docs, per_task, "score double", keep_text)


def toxic_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5) of every document.

    Labels of the documents in fold 0 are never learned from. Null and empty
    texts have no n-grams and get the score of the intercept alone. Repeated
    rows are scored each; an empty table gives no rows; other columns of
    ``docs`` are not read.
    """
    weights, intercept = fit(spark, docs, labels.where(fold(F.col("doc_id"), folds) != 0))
    return (score(docs.select("doc_id", "text"), weights, intercept)
            .select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
