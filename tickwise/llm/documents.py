"""Shared pieces of the corpus operators: table access, Arrow mapping, folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.sources.tables import read_table

# Rows sent to Python at a time. Texts may be long, so batches stay small.
ARROW_ROWS = 1_000

# Lower-cases A-Z and leaves every other byte, so offsets stay valid.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_corpus(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """One corpus table with only ``columns``, in a session set for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return read_table(spark, root, name, columns)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def map_texts(df: DataFrame, rows_of: Callable[[], Callable[[list[bytes | None]], list]], schema: str,
              keep_text: bool = False) -> DataFrame:
    """Replace ``text`` by columns computed from it in Python, keeping the other columns.

    With ``keep_text`` the text stays as well. Columns of ``df`` that have the
    name of a new one give way to it.

    ``rows_of`` runs once per task and returns a function from a list of UTF-8
    texts (null stays ``None``) to one list or Arrow array for each field of
    ``schema``, a DDL list of the new fields.
    """
    new = StructType.fromDDL(schema)
    kept = [f for f in df.schema.fields if f.name not in new.names and (keep_text or f.name != "text")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = rows_of()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            made = compute(texts)
            arrays = [batch.column(n) for n in names]
            arrays += [a if isinstance(a, pa.Array) else pa.array(a) for a in made.values()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*names, *made])

    return df.mapInArrow(run, StructType(kept + new.fields))
