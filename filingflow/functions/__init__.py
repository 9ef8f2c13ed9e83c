"""Column -> Column functions over filing fields; all built from Spark's JVM-side expressions."""

from filingflow.functions.capacity import (
    first_non_digits,
    first_number,
    split_capacity,
    suffix_number,
    suffix_unit,
    to_mbps,
)
from filingflow.functions.counts import default_if_null, lenient_int, long_product, total_services_requested
from filingflow.functions.dates import (
    MONTH_NAMES,
    US_DATETIME_LAYOUT,
    event_time,
    iso_date,
    month_name,
    month_of,
    month_title,
    written_date,
)
from filingflow.functions.rows import (
    PREFERRED_VERSIONS,
    nested_field,
    round_half_up,
    rows_to_json,
    surrogate_key,
    version_priority,
)

__all__ = [
    "MONTH_NAMES",
    "PREFERRED_VERSIONS",
    "US_DATETIME_LAYOUT",
    "default_if_null",
    "event_time",
    "first_non_digits",
    "first_number",
    "iso_date",
    "lenient_int",
    "long_product",
    "month_name",
    "month_of",
    "month_title",
    "nested_field",
    "round_half_up",
    "rows_to_json",
    "split_capacity",
    "suffix_number",
    "suffix_unit",
    "surrogate_key",
    "to_mbps",
    "total_services_requested",
    "version_priority",
    "written_date",
]
