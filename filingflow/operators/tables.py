"""Derived columns and the four application-grain tables built from preferred rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions import (
    first_non_digits,
    first_number,
    nested_field,
    surrogate_key,
    total_services_requested,
)
from filingflow.schema import (
    BILLED_ENTITY_COLUMNS,
    CONTACT_COLUMNS,
    EXPORT_RENAMES,
    RFP_TABLE_COLUMNS,
    SERVICE_COLUMNS,
)

TOTAL_COLUMN = "total_services_requested"
CAPACITY_COLUMNS = ("minimum_capacity", "maximum_capacity")


def with_total_services(df: DataFrame, quantity: str = "quantity", entities: str = "entities") -> DataFrame:
    """Add ``total_services_requested`` = quantity x entities (lenient, NULL as one, bigint)."""
    return df.withColumn(TOTAL_COLUMN, total_services_requested(quantity, entities))


def with_capacity_split(df: DataFrame, columns: Sequence[str] = CAPACITY_COLUMNS) -> DataFrame:
    """Add ``<col>_value`` and ``<col>_unit`` texts for each capacity column."""
    new = {}
    for c in columns:
        new[f"{c}_value"] = first_number(c)
        new[f"{c}_unit"] = first_non_digits(c)
    return df.withColumns(new)


def rfp_table(preferred: DataFrame) -> DataFrame:
    """The fifteen-column application table of preferred rows."""
    df = with_capacity_split(with_total_services(preferred))
    df = df.withColumn("request_for_proposal_document", nested_field("rfp_documents", "url"))
    return df.select(*RFP_TABLE_COLUMNS)


def keyed_table(preferred: DataFrame, columns: Sequence[str], with_application: bool = False) -> DataFrame:
    """A fresh random ``unique_id`` plus ``columns`` copied unchanged, one row per preferred row.

    The random id links to nothing; ``with_application`` adds ``application_number`` as a key
    back to the application table.
    """
    link = ["application_number"] if with_application else []
    return preferred.select(surrogate_key().alias("unique_id"), *link, *columns)


def billed_entities_table(preferred: DataFrame, with_application: bool = False) -> DataFrame:
    """Random id plus the seven billed-entity fields; entities are not de-duplicated."""
    return keyed_table(preferred, BILLED_ENTITY_COLUMNS, with_application)


def contacts_table(preferred: DataFrame, with_application: bool = False) -> DataFrame:
    """Random id plus the nine contact fields of each preferred row."""
    return keyed_table(preferred, CONTACT_COLUMNS, with_application)


def services_table(preferred: DataFrame, with_application: bool = False) -> DataFrame:
    """Random id plus category, type and service request id of each preferred row."""
    return keyed_table(preferred, SERVICE_COLUMNS, with_application)


def split_tables(preferred: DataFrame) -> dict[str, DataFrame]:
    """The four application-grain tables, all from the same preferred rows."""
    return {
        "rfp_table": rfp_table(preferred),
        "billed_entities_table": billed_entities_table(preferred),
        "contacts_table": contacts_table(preferred),
        "services_table": services_table(preferred),
    }


def export_columns(export: DataFrame) -> DataFrame:
    """Give the independent export raw field names and types, so one set of operators serves both.

    The status column takes its raw name; integer ids and the year become decimal text; quantity
    stays double and entities int.
    """
    df = export.withColumnsRenamed(EXPORT_RENAMES)
    as_text = ["application_number", "funding_year", "billed_entity_number", "service_request_id"]
    return df.withColumns({c: F.col(c).cast("string") for c in as_text if c in df.columns})


LINE_COLUMNS = (
    "record_id", "service_request_id", "service_category", "service_type", "quantity", "entities",
    "minimum_capacity", "maximum_capacity", "narrative",
)


def application_documents(lines: DataFrame) -> DataFrame:
    """One nested document per application: its billed entity, its contact and all its service ``lines``.

    Lines are ordered by service request id as text (NULL last), then record id; what holds for the whole
    application is taken from the first. ``lines`` has every record once.
    """
    place = (F.col("service_request_id").isNull().alias("last"), F.col("service_request_id").alias("request"), F.col("record_id").alias("record"))
    short = lambda columns, prefix: F.struct(*(F.col(c).alias(c.removeprefix(prefix)) for c in columns)).alias(prefix.rstrip("_"))
    head = F.struct(
        *place, "form_version", "funding_year", "fcc_form_470_status", F.col("rfp_documents.url").alias("document_url"),
        short(BILLED_ENTITY_COLUMNS, "billed_entity_"), short(CONTACT_COLUMNS, "contact_"),
    )
    grouped = with_total_services(lines).groupBy("application_number").agg(
        F.min(head).alias("head"), F.array_sort(F.collect_list(F.struct(*place, F.struct(*LINE_COLUMNS).alias("line")))).alias("lines"),
        F.sum(TOTAL_COLUMN).alias("total_services"),
    )
    shared = ("form_version", "funding_year", "fcc_form_470_status", "document_url", "billed_entity", "contact")
    return grouped.select("application_number", *(f"head.{c}" for c in shared), F.col("lines.line").alias("lines"), "total_services")
