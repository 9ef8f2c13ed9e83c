"""Count columns: lenient integer reading of count text, defaults and overflow-free products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingflow.functions._util import as_col

# Optional spaces, optional sign, integer digits, optional '.' plus digits, optional spaces.
_WITH_INTEGER_PART = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"
# Optional spaces, optional sign, a '.' with optional digits and no integer digits.
_FRACTION_ONLY = r"^ *[+-]?\.[0-9]* *\z"


def lenient_int(c: Column | str) -> Column:
    """Read count text as a 32-bit integer, leniently.

    The integer part of a plain decimal is kept (``'2.9'`` is 2, ``' 7 '`` is 7, ``'+4'`` is 4);
    a fraction without integer digits (``'.5'``) is 0; junk (``'1,000'``, ``'n/a'``, ``''``),
    values beyond the int range and NULL are NULL. Works the same with or without ANSI mode.
    """
    c = as_col(c)
    integer_part = F.regexp_extract(c, _WITH_INTEGER_PART, 1)
    as_int = F.nullif(integer_part, F.lit("")).try_cast("int")
    return F.when(c.rlike(_FRACTION_ONLY), F.lit(0)).otherwise(as_int)


def default_if_null(c: Column | str, default: int = 1) -> Column:
    """Replace NULL by ``default`` (a missing count counts as one)."""
    return F.coalesce(as_col(c), F.lit(default))


def long_product(a: Column | str, b: Column | str) -> Column:
    """Product of two integer columns as bigint; exact for any pair of 32-bit values."""
    return as_col(a).cast("long") * as_col(b).cast("long")


def total_services_requested(quantity: Column | str, entities: Column | str) -> Column:
    """Quantity times entities, each read leniently with NULL counting as one, as bigint."""
    return long_product(default_if_null(lenient_int(quantity)), default_if_null(lenient_int(entities)))
