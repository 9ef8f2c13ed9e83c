"""Learning from the records: filling in missing service categories and forecasting volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions import iso_date

CATEGORY = "service_category"
MISSING = "(missing)"
# Fields the category is learned from: the service kind, the applicant kind and whether the
# request states a capacity (mostly absent for internal connections).
CATEGORY_FEATURES = ("service_type", "applicant_type", "has_minimum_capacity", "has_maximum_capacity")


def category_features(df: DataFrame) -> DataFrame:
    """Categorical text features, NULL spelled out so it is a value of its own."""
    return df.select(
        "*",
        F.coalesce("service_type", F.lit(MISSING)).alias("f_service_type"),
        F.coalesce("applicant_type", F.lit(MISSING)).alias("f_applicant_type"),
        F.col("minimum_capacity").isNotNull().cast("string").alias("f_has_minimum_capacity"),
        F.col("maximum_capacity").isNotNull().cast("string").alias("f_has_maximum_capacity"),
    )


def category_pipeline(features: Sequence[str] = CATEGORY_FEATURES) -> Pipeline:
    """Index and one-hot encode the features, then fit a multinomial naive Bayes model.

    Fitting is one distributed aggregation of feature counts per category; prediction is a JVM
    transform with no Python in the path.
    """
    cols = [f"f_{f}" for f in features]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cols]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cols], outputCols=[f"{c}_v" for c in cols], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in cols], outputCol="features")
    label = StringIndexer(inputCol=CATEGORY, outputCol="label")
    model = NaiveBayes(modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[*indexers, encoder, assembler, label, model])


def fit_category_model(raw: DataFrame) -> PipelineModel:
    """Fit on the rows whose category is known."""
    training = category_features(raw.where(F.col(CATEGORY).isNotNull()))
    return category_pipeline().fit(training)


def predict_category(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``predicted_category`` for each row, as a category label."""
    labels = model.stages[-2].labels
    scored = model.transform(category_features(rows))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_label.transform(scored)


def impute_categories(raw: DataFrame) -> DataFrame:
    """Predicted category of every row whose category is missing (repeats kept)."""
    model = fit_category_model(raw)
    missing = raw.where(F.col(CATEGORY).isNull())
    return predict_category(model, missing).select("record_id", "predicted_category")


def monthly_certifications(preferred: DataFrame) -> DataFrame:
    """Applications certified per funding year and calendar month, zero where none were.

    The month grid is made per year with ``sequence``, so no cross join is needed.
    """
    df = preferred.where(F.col("funding_year").rlike(r"^[0-9]{4}\z")).select(
        F.col("funding_year").cast("int").alias("year"),
        F.month(iso_date("certified_date_time")).alias("month"),
    )
    counts = df.where(F.col("month").isNotNull()).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    grid = df.select("year").distinct().select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return grid.join(counts, ["year", "month"], "left").select("year", "month", F.coalesce("n", F.lit(0)).alias("applications"))


def forecast_next_year(history: DataFrame) -> DataFrame:
    """Per calendar month, a least-squares trend of applications over funding years, projected
    to the year after the latest one (never below zero)."""
    next_year = history.select(F.max("year") + 1).scalar()
    y = F.col("applications").cast("double")
    x = F.col("year").cast("double")
    fit = history.groupBy("month").agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.avg(y).alias("mean"),
        F.count(F.lit(1)).alias("years"),
        F.max_by("applications", "year").alias("last_year_applications"),
    )
    trend = F.col("intercept") + F.col("slope") * next_year.cast("double")
    estimate = F.when(F.col("years") >= 2, trend).otherwise(F.col("mean"))
    return fit.select(
        next_year.cast("string").alias("funding_year"),
        "month",
        F.greatest(F.lit(0.0), F.round(F.coalesce(estimate, F.col("mean")), 1)).alias("forecast_applications"),
        F.col("years").cast("long").alias("history_years"),
        F.col("last_year_applications").cast("long"),
    )
