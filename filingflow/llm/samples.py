"""Folds of documents, and a bounded sample of labelled texts on which the quality classifier is trained."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int, longest: int
) -> pa.Table:
    """(text, label) of at most ``rows`` labelled documents of up to ``longest`` characters, chosen by a hash of their id.

    ``usable`` is a condition on ``doc_id``. The result is at most ``rows * longest`` characters,
    whatever the size of the corpus, and the same for the same tables.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(usable & F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id", F.lit(7)), "label")
        .limit(rows)
    )
    texts = documents.select("doc_id", "text").where(F.length("text") <= longest)
    return (
        texts.join(F.broadcast(chosen), "doc_id")
        .select("text", "label", F.xxhash64("doc_id", F.lit(8)).alias("order"))
        .toArrow()
        .sort_by([("order", "ascending"), ("text", "ascending")])
        .drop_columns("order")
    )
