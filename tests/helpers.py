"""Small record tables built by the tests themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.schema import RAW_SCHEMA


def records(spark: SparkSession, n: int, years: tuple[str, ...] = ("2023", "2024")) -> DataFrame:
    """``n`` made-up raw records: ids 0..n-1, years in turn, one application per ten records."""
    base = spark.range(n).select(F.col("id").alias("record_id"))
    year = F.element_at(F.array(*[F.lit(y) for y in years]), (F.col("record_id") % len(years) + 1).cast("int"))
    cols = {
        "application_number": F.concat(F.lit("A"), (F.col("record_id") / 10).cast("long").cast("string")),
        "form_version": F.when(F.col("record_id") % 3 == 0, F.lit("Current")).otherwise(F.lit("Original")),
        "funding_year": year,
        "quantity": (F.col("record_id") % 5).cast("string"),
        "service_request_id": F.col("record_id").cast("string"),
    }
    out = base.withColumns(cols)
    for f in RAW_SCHEMA.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*RAW_SCHEMA.fieldNames())


def odd_rows(spark: SparkSession) -> DataFrame:
    """Made-up rows whose text must survive storage: quotes, commas, line breaks, accents,
    empty strings, spaces at the ends, leading zeros, NULLs and documents with and without url."""
    values = [
        (1, "A1", "Current ", "2024", 'say "hi", ok', "", {"url": "https://docs.example/a"}, "line1\nline2", "00501"),
        (2, "A2", "Original", "2024", None, " 7 ", {"url": None}, "café — ñ", "0"),
        (3, None, "current", "2024", "a,b", "n/a", None, "x" * 20000, None),
        (3, None, "current", "2024", "a,b", "n/a", None, "x" * 20000, None),
        (4, "A4", None, "2024", "\\N", " 100 Mbps", {"url": ""}, "", "12345-6789"),
    ]
    rows = []
    for rid, app, version, year, name, qty, doc, narrative, zip_code in values:
        row = {f.name: None for f in RAW_SCHEMA.fields}
        row.update(
            record_id=rid, application_number=app, form_version=version, funding_year=year, billed_entity_name=name,
            quantity=qty, rfp_documents=doc, narrative=narrative, billed_entity_zip=zip_code,
        )
        rows.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def multiset(df: DataFrame) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)
