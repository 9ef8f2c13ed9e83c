"""The corpus pipeline's stages on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


#: Names of columns that stages might use for themselves.
CLASHING = ("path", "found", "place", "row", "start", "doc", "mix_blocks", "component_id")


class Lengths:
    """Stands in for the piece reader, which needs a vocabulary file."""

    def __init__(self, spark):
        pass

    def encode(self, text):
        return F.array(F.length(text))


def test_last_stage_keeps_the_order_of_several_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "Reader", Lengths)
    docs = spark.range(0, 4000, 1, 4).select(
        F.col("id").alias("doc_id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), (F.col("id") / 1000).cast("int") + 1).alias("text"),
        F.lit("en").alias("lang"), F.lit("s").alias("source"),
    )
    docs.write.parquet(f"{scratch_dir}/mixed")
    found = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch_dir}/mixed"), "").collect()
    assert [r["doc_id"] for r in found] == list(range(4000))
    assert [r["doc_id"] for r in sorted(found, key=lambda r: r["place"])] == list(range(4000))


def test_one_row_of_each_group_stays(spark, scratch_dir):
    one, other, third = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(5, one), (5, one), (None, one), (7, one + " more"), (None, other), (None, other), (5, third), (8, None), (None, ""), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    table.withColumns({c: F.lit(1) for c in CLASHING}).repartition(3).write.parquet(f"{scratch_dir}/docs")
    found = corpus_pipeline.keep_one_copy(spark, spark.read.parquet(f"{scratch_dir}/docs"), "").select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(5, one), (None, other), (5, third), (8, None), (None, ""), (None, "")]))


def test_secrets_and_mixing_keep_columns_of_any_name(spark, scratch_dir):
    """A made-up password in one of the texts."""
    rows = [(k, "password = abcdefgh1234" if k == 3 else "plain", "en", "s" if k % 2 else None, 5) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns({c: F.lit(c) for c in CLASHING})
    table.write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    for stage in (corpus_pipeline.remove_secrets, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and found.count() == 300
        assert {tuple(r) for r in found.select(*CLASHING).collect()} == {CLASHING}
    clean = {r["doc_id"]: r["text"] for r in corpus_pipeline.remove_secrets(spark, docs, "").collect()}
    assert "abcdefgh1234" not in clean[3] and clean[4] == "plain"
