"""From raw documents to token ids: five stages, each written and read again before the next.

``run(spark, data_dir)`` applies them to the ``documents`` table of a folder. Low-quality documents and
surplus near copies go, secrets are replaced in the texts, sources are interleaved, and the last stage
returns piece ids.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm import credentials, quality, queries, similar_texts
from filingflow.llm.pieces import Reader
from filingflow.llm.samples import fold
from filingflow.session import run_dir

#: Rows that places leave room for in one file.
FILE_ROWS = 1 << 40


def placed(docs: DataFrame) -> DataFrame:
    """(doc, place): the rows of ``docs``, read from files, and the rank of each in the order they were written in.

    Spark reads files in another order than it wrote them, so the order is taken from their numbers.
    """
    paths = [r[0] for r in docs.select("_metadata.file_path").distinct().collect()]
    number = lambda path: int((re.search(r"/part-(\d+)[^/]*$", path) or [0, 0])[1])
    files = [(path, k * FILE_ROWS) for k, path in enumerate(sorted(paths, key=lambda path: (number(path), path)))]
    starts = docs.sparkSession.createDataFrame(files, "path string, start long")
    rows = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    return rows.join(F.broadcast(starts), "path").select("doc", (F.col("start") + F.col("row")).alias("place"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit(docs, queries.table(spark, sf_dir, "labels"), fold(F.col("doc_id"), 5) != 0)
    return docs.where(quality.quality_score(model, F.col("text")) >= queries.LEAST_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, and of equal ids the first.

    Rows are told apart by their place, so repeated and NULL ids count as documents of their own. A row
    without an id stays only if no row of its group has one.
    """
    rows = placed(docs)
    groups = similar_texts.similar_texts(rows.select("place", "doc.text"), "place").select(F.col("doc_id").alias("place"), "component_id")
    members = groups.join(rows.select("place", "doc.doc_id"), "place").checkpoint()
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"))
    kept = members.groupBy("component_id").agg(best.alias("best")).select("best.place")
    return rows.join(members.join(kept, "place", "left_anti").select("place"), "place", "left_anti").select("doc.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with the secrets in its text replaced by their kind."""
    found = credentials.with_credentials(docs.select(F.struct("*").alias("doc")), F.col("doc.text"))
    clean = found.select("doc", credentials.redacted(F.col("doc.text"), F.col("found")).alias("clean"))
    fresh = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*(fresh.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, in an order that mixes the sources to their target weights."""
    return queries.tempered_mix(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, in the order of ``docs``, which ``place`` keeps."""
    return placed(docs).sort("place").select("doc.doc_id", "doc.lang", "doc.source", Reader(spark).encode(F.col("doc.text")).alias("ids"), "place")


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's rows."""
    docs, path = queries.table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
