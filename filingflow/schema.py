"""Declared schemas and column lists of the filing records and the tables built from them.

Records arrive as loosely typed text, so every raw field except the record id and the nested
request-for-proposal document is a string. Declaring the schema (instead of inferring it) keeps
absent or always-null fields as NULL columns and spares every read an inference pass.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DOCUMENT_TYPE = StructType([StructField("url", StringType())])

# Raw record fields, in the order the paged source delivers them.
RAW_FIELDS: list[tuple[str, object]] = [
    ("record_id", LongType()),
    ("application_number", StringType()),
    ("form_version", StringType()),
    ("funding_year", StringType()),
    ("fcc_form_470_status", StringType()),
    ("applicant_type", StringType()),
    ("quantity", StringType()),
    ("entities", StringType()),
    ("minimum_capacity", StringType()),
    ("maximum_capacity", StringType()),
    ("rfp_documents", DOCUMENT_TYPE),
    ("rfp_identifier", StringType()),
    ("rfp_upload_date", StringType()),
    ("allowable_contract_date", StringType()),
    ("certified_date_time", StringType()),
    ("last_modified_date_time", StringType()),
    ("billed_entity_name", StringType()),
    ("billed_entity_number", StringType()),
    ("billed_entity_phone", StringType()),
    ("billed_entity_email", StringType()),
    ("billed_entity_city", StringType()),
    ("billed_entity_state", StringType()),
    ("billed_entity_zip", StringType()),
    ("contact_name", StringType()),
    ("contact_email", StringType()),
    ("contact_phone", StringType()),
    ("contact_phone_ext", StringType()),
    ("contact_address1", StringType()),
    ("contact_address2", StringType()),
    ("contact_city", StringType()),
    ("contact_state", StringType()),
    ("contact_zip", StringType()),
    ("service_category", StringType()),
    ("service_type", StringType()),
    ("service_request_id", StringType()),
    ("narrative", StringType()),
]

RAW_SCHEMA = StructType([StructField(n, t) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# The change feed carries the same records without the free-text narrative.
FEED_RECORD_FIELDS = [(n, t) for n, t in RAW_FIELDS if n != "narrative"]
FEED_RECORD_COLUMNS = [n for n, _ in FEED_RECORD_FIELDS]

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# Columns of the independent export, named after its display headers.
EXPORT_SCHEMA = StructType(
    [
        StructField("application_number", LongType()),
        StructField("form_version", StringType()),
        StructField("funding_year", IntegerType()),
        StructField("form_status", StringType()),
        StructField("billed_entity_number", LongType()),
        StructField("billed_entity_name", StringType()),
        StructField("billed_entity_state", StringType()),
        StructField("service_request_id", LongType()),
        StructField("service_category", StringType()),
        StructField("service_type", StringType()),
        StructField("quantity", DoubleType()),
        StructField("entities", IntegerType()),
        StructField("minimum_capacity", StringType()),
        StructField("maximum_capacity", StringType()),
        StructField("certified_date_time", StringType()),
        StructField("last_modified_date_time", StringType()),
    ]
)

# The export's display headers, lower-cased with spaces and '/' turned into '_', map onto
# raw field names; only the status header differs.
EXPORT_RENAMES = {"form_status": "fcc_form_470_status"}

# Output tables of one funding year, in the column order they are written.
RFP_TABLE_COLUMNS = [
    "application_number",
    "request_for_proposal_document",
    "rfp_identifier",
    "rfp_upload_date",
    "minimum_capacity_value",
    "minimum_capacity_unit",
    "maximum_capacity_value",
    "maximum_capacity_unit",
    "total_services_requested",
    "form_version",
    "funding_year",
    "fcc_form_470_status",
    "allowable_contract_date",
    "certified_date_time",
    "last_modified_date_time",
]

BILLED_ENTITY_COLUMNS = [
    "billed_entity_name",
    "billed_entity_number",
    "billed_entity_phone",
    "billed_entity_email",
    "billed_entity_city",
    "billed_entity_state",
    "billed_entity_zip",
]

CONTACT_COLUMNS = [
    "contact_name",
    "contact_email",
    "contact_phone",
    "contact_phone_ext",
    "contact_address1",
    "contact_address2",
    "contact_city",
    "contact_state",
    "contact_zip",
]

SERVICE_COLUMNS = ["service_category", "service_type", "service_request_id"]

RFP_TABLE_SCHEMA = StructType(
    [
        StructField(c, LongType() if c == "total_services_requested" else StringType())
        for c in RFP_TABLE_COLUMNS
    ]
)


def keyed_schema(columns: list[str]) -> StructType:
    """All-text schema of a table with a leading ``unique_id`` column."""
    return StructType([StructField(c, StringType()) for c in ["unique_id", *columns]])


MONTHLY_SUMMARY_SCHEMA = StructType(
    [
        StructField("month_name", StringType()),
        StructField("avg_services_requested", DoubleType()),
        StructField("month", IntegerType()),
    ]
)

# Schemas the output tables are read back with, so CSV storage does not change values.
OUTPUT_TABLE_SCHEMAS = {
    "rfp_table": RFP_TABLE_SCHEMA,
    "billed_entities_table": keyed_schema(BILLED_ENTITY_COLUMNS),
    "contacts_table": keyed_schema(CONTACT_COLUMNS),
    "services_table": keyed_schema(SERVICE_COLUMNS),
    "monthly_summary": MONTHLY_SUMMARY_SCHEMA,
}

OUTPUT_TABLES = list(OUTPUT_TABLE_SCHEMAS)
MONTHLY_TABLE = "monthly_summary"
