"""A training corpus from raw documents: filter, deduplicate, decontaminate, tokenise.

Each stage takes the session, the documents that its predecessor kept, and the
folder of stored tables, and returns a DataFrame. ``run`` writes each stage's
result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize
from tickwise.llm import decontaminate, exact_dedup, sentencepiece_dropout, simhash, toxicity
from tickwise.llm.documents import read_corpus

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.5."""
    weights, intercept = toxicity.fit(spark, docs, read_corpus(spark, sf_dir, "labels", "doc_id", "toxic"))
    return toxicity.score(docs, weights, intercept, keep_text=True).where("score < 0.5").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that is equal up to white space."""
    return docs.join(exact_dedup.exact_copies(spark, docs).where("kept"), "doc_id", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group linked by SimHash fingerprints."""
    first = simhash.near_copies(spark, docs).where("doc_id = component_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word passage of a benchmark item."""
    return decontaminate.clean_documents(docs, read_corpus(spark, sf_dir, "benchmark", "item_id", "text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as SentencePiece ids under merge-dropout, without their text."""
    return sentencepiece_dropout.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_corpus(spark, sf_dir, "documents", *DOCUMENT_COLUMNS)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
