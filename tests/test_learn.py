"""The category model by held-out accuracy, and the volume forecast on counts with a known trend."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingflow.operators import learn, versions
from filingflow.plans._sources import read_filings
from filingflow.schema import RAW_SCHEMA


def test_category_model_held_out_accuracy(spark, data_dir):
    known = read_filings(spark, data_dir).where(F.col("service_category").isNotNull())
    model = learn.fit_category_model(known.where(F.col("record_id") % 5 != 0))
    scored = learn.predict_category(model, known.where(F.col("record_id") % 5 == 0))
    accuracy = scored.agg(F.avg((F.col("predicted_category") == F.col("service_category")).cast("double"))).first()[0]
    assert accuracy >= 0.95


def test_imputation_covers_every_missing_row(spark, data_dir):
    raw = read_filings(spark, data_dir)
    out = learn.impute_categories(raw)
    missing = raw.where(F.col("service_category").isNull())
    assert sorted(r[0] for r in out.select("record_id").collect()) == sorted(r[0] for r in missing.select("record_id").collect())
    assert {r[0] for r in out.select("predicted_category").distinct().collect()} <= {"Category 1", "Category 2"}


def _applications(spark, counts):
    """Made-up certified applications: ``counts[(year, month)]`` of them in that month."""
    rows, rid = [], 0
    for (year, month), n in counts.items():
        for _ in range(n):
            row = {f.name: None for f in RAW_SCHEMA.fields}
            row.update(
                record_id=rid, application_number=f"A{rid}", form_version="Original", funding_year=str(year),
                certified_date_time=f"{year - 1 if month >= 7 else year}-{month:02d}-15T10:00:00.000",
            )
            rows.append(tuple(row[f.name] for f in RAW_SCHEMA.fields))
            rid += 1
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_forecast_follows_a_linear_trend(spark):
    counts = {(2021, 1): 10, (2022, 1): 20, (2023, 1): 30, (2021, 8): 6, (2022, 8): 4, (2023, 8): 2}
    preferred = versions.preferred_version(_applications(spark, counts))
    out = {r["month"]: r for r in learn.forecast_next_year(learn.monthly_certifications(preferred)).collect()}
    assert out[1]["funding_year"] == "2024"
    assert out[1]["forecast_applications"] == 40.0 and out[1]["last_year_applications"] == 30
    assert out[8]["forecast_applications"] == 0.0
    assert out[3]["forecast_applications"] == 0.0 and out[3]["history_years"] == 3
    assert len(out) == 12
