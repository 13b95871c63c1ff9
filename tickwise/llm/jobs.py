"""Corpus queries over a folder of stored tables, at production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import (decontaminate, exact_dedup, language, lexical_search, main_text, repeats, sentencepiece_dropout,
                          sharding, simhash, token_counts, toxicity)
from tickwise.llm.documents import read_corpus


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat ten-word passages of benchmark items, and how much of them."""
    return decontaminate.contamination(read_corpus(spark, root, "documents", "doc_id", "text"),
                                       read_corpus(spark, root, "benchmark", "item_id", "text")).drop("spans")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones outside the held-out fold."""
    return toxicity.toxic_scores(spark, read_corpus(spark, root, "documents", "doc_id", "text"),
                                 read_corpus(spark, root, "labels", "doc_id", "toxic"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned outside the held-out fold."""
    return language.predicted_languages(read_corpus(spark, root, "documents", "doc_id", "text", "lang"))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Near copies: documents linked by SimHash fingerprints at most two bits apart."""
    return simhash.near_copies(spark, read_corpus(spark, root, "documents", "doc_id", "text"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies up to white space, and which of each group stays."""
    return exact_dedup.exact_copies(spark, read_corpus(spark, root, "documents", "doc_id", "text"))


def token_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids under merge-dropout, checked to decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_dropout.encode(read_corpus(spark, root, "documents", "doc_id", "text"), model)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of 24 shards of near-equal bytes, equal texts together."""
    return sharding.packed_shards(spark, read_corpus(spark, root, "documents", "doc_id", "text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(read_corpus(spark, root, "pages", "page_id", "url", "html"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the bytes of strings of 200 bytes that also occur elsewhere."""
    return repeats.without_repeats(spark, read_corpus(spark, root, "documents", "doc_id", "text"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item, by the terms they share."""
    return lexical_search.search(spark, read_corpus(spark, root, "documents", "doc_id", "text"),
                                 read_corpus(spark, root, "benchmark", "item_id", "text"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens every document has."""
    return token_counts.count_tokens(read_corpus(spark, root, "documents", "doc_id", "text"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
