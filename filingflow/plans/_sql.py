"""Shared fragments of the result SQL that states, in DuckDB, what the queries return.

Each query module composes its result SQL from these pieces; the tests run it in DuckDB over
the same tables (registered as views ``filings``, ``filing_feed`` and ``audit_export``) and
compare it with the Spark result.
"""

from __future__ import annotations


def lenient_int(x: str) -> str:
    """Lenient integer reading of count text, as in ``functions.lenient_int``."""
    return (
        f"(CASE WHEN regexp_matches({x}, '^ *[+-]?[.][0-9]* *$') THEN 0 "
        f"ELSE TRY_CAST(NULLIF(regexp_extract({x}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER) END)"
    )


def total_services(q: str = "quantity", e: str = "entities") -> str:
    return (
        f"(CAST(COALESCE({lenient_int(q)}, 1) AS BIGINT) * CAST(COALESCE({lenient_int(e)}, 1) AS BIGINT))"
    )


def iso_date(x: str) -> str:
    return (
        f"TRY_CAST(NULLIF(regexp_extract({x}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([T ].*)?$', 1), '') AS DATE)"
    )


def month_of(x: str) -> str:
    return f"CAST(month({iso_date(x)}) AS INTEGER)"


def us_or_iso_month(x: str) -> str:
    """Month of ISO text, else of 'MM/dd/yyyy hh:mm:ss AM' text."""
    return (
        f"CAST(COALESCE(month({iso_date(x)}), month(try_strptime({x}, '%m/%d/%Y %I:%M:%S %p'))) AS INTEGER)"
    )


MONTH_NAME_LIST = (
    "['january','february','march','april','may','june','july','august',"
    "'september','october','november','december']"
)


def month_name(m: str) -> str:
    return f"(CASE WHEN {m} BETWEEN 1 AND 12 THEN {MONTH_NAME_LIST}[{m}] END)"


def month_title(m: str) -> str:
    return f"(CASE WHEN {m} BETWEEN 1 AND 12 THEN upper({MONTH_NAME_LIST}[{m}][1]) || {MONTH_NAME_LIST}[{m}][2:] END)"


def round_avg_int(total: str, scale: int) -> str:
    """Exact half-away-from-zero rounding of the mean of integer values."""
    f = 10**scale
    return (
        f"(CASE WHEN count({total}) = 0 THEN NULL ELSE "
        f"CAST(sign(sum({total})) * floor((2 * {f} * abs(sum({total})) + count({total})) / (2 * count({total}))) / {f} AS DOUBLE) END)"
    )


def round_half_up(x: str, scale: int) -> str:
    """Half-away-from-zero rounding decided on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), {scale}) AS DOUBLE)"


def preferred(source: str = "filings", where: str = "TRUE") -> str:
    """Preferred rows: Current before Original, then smallest service_request_id, then record_id."""
    return f"""
    SELECT * EXCLUDE (__rn) FROM (
      SELECT *, row_number() OVER (
          PARTITION BY application_number
          ORDER BY CASE WHEN form_version = 'Current' THEN 1 ELSE 2 END,
                   service_request_id ASC NULLS LAST, record_id ASC NULLS LAST) AS __rn
      FROM {source}
      WHERE form_version IN ('Current', 'Original') AND ({where})
    ) WHERE __rn = 1
    """


def preferred_export() -> str:
    """Preferred rows of the export: Current first, then smallest service_request_id."""
    return """
    SELECT * EXCLUDE (__rn) FROM (
      SELECT *, row_number() OVER (
          PARTITION BY application_number
          ORDER BY CASE WHEN form_version = 'Current' THEN 1 ELSE 2 END,
                   service_request_id ASC NULLS LAST) AS __rn
      FROM audit_export
      WHERE form_version IN ('Current', 'Original')
    ) WHERE __rn = 1
    """


def capacity_value(x: str) -> str:
    return f"regexp_extract({x}, '[0-9]+[.]?[0-9]*', 0)"


def capacity_unit(x: str) -> str:
    return f"regexp_extract({x}, '[^0-9]+', 0)"


RFP_SELECT = f"""
    application_number,
    rfp_documents.url AS request_for_proposal_document,
    rfp_identifier,
    rfp_upload_date,
    {capacity_value('minimum_capacity')} AS minimum_capacity_value,
    {capacity_unit('minimum_capacity')} AS minimum_capacity_unit,
    {capacity_value('maximum_capacity')} AS maximum_capacity_value,
    {capacity_unit('maximum_capacity')} AS maximum_capacity_unit,
    {total_services()} AS total_services_requested,
    form_version,
    funding_year,
    fcc_form_470_status,
    allowable_contract_date,
    certified_date_time,
    last_modified_date_time
"""
