"""Queries that apply the corpus operators to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm import archive, credentials, licenses, mixing, near_vectors, packing, phrases, pivots, quality, similar_texts, toxicity
from filingflow.llm.pieces import Reader
from filingflow.llm.samples import fold
from filingflow.llm.token_ids import TokenIds
from filingflow.session import run_dir

#: Probability from which a text counts as good, or as toxic.
LEAST_SCORE = 0.3
#: Sources are weighted by their size to this power, so that small ones are not drowned.
TEMPER = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    reader = Reader(spark)
    rows = table(spark, data_dir, "documents").select("doc_id", "text", reader.encode(F.col("text")).alias("ids"))
    restored = reader.decode(F.col("ids")) == F.replace("text", F.lit("▁"), F.lit(" "))
    return rows.select("doc_id", F.size("ids").alias("n_ids"), "ids", restored.alias("restored"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document, with the places of the names."""
    found = licenses.license_labels(table(spark, data_dir, "documents")).select("doc_id", "licenses.*")
    return found.select(
        "doc_id", "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word",
        F.col("name_labels").alias("base_labels"), "labels", "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the ids is held out of training."""
    documents = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.fit(documents, table(spark, data_dir, "labels"), ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the strong patterns, their digest, and all reported spans."""
    rows = credentials.with_credentials(table(spark, data_dir, "documents").select("doc_id", "text"), F.col("text"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    strong = F.filter("found", lambda s: s["kind"].isin(*credentials.STRONG))
    return rows.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in credentials.STRONG),
        F.sha2(credentials.listed(strong), 256).alias("base_sha256"),
        credentials.listed(F.col("found")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the ids is held out of training."""
    documents = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit(documents, table(spark, data_dir, "labels"), ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_texts.similar_texts(table(spark, data_dir, "documents"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies of each embedding, whatever its label, and the group they form."""
    return near_vectors.near_vectors(table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a content-addressed archive and read every record back."""
    path = run_dir(spark, "archive")
    archive.write_archive(table(spark, data_dir, "pages"), path)
    return archive.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order that mixes their sources by tempered size."""
    return tempered_mix(table(spark, data_dir, "documents"))


def tempered_mix(documents: DataFrame) -> DataFrame:
    """``documents`` mixed with each source weighted by its size to the power ``TEMPER``."""
    weights = {source: n**TEMPER for source, n in mixing.source_sizes(documents).items()}
    return mixing.mixed(documents, weights, other=min(weights.values(), default=1.0))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20."""
    return pivots.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def ranked_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, over all documents."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's token ids lie in training sequences of 4096."""
    return packing.packed(packing.pieces(table(spark, data_dir, "documents"), TokenIds(spark)))
