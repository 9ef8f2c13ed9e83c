"""Row-level helpers: nested fields, random keys, version priority, rounding and JSON rendering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingflow.functions._util import as_col

# Form versions that may be kept, most preferred first.
PREFERRED_VERSIONS = ("Current", "Original")


def nested_field(c: Column | str, field: str = "url") -> Column:
    """A member of a struct (or map) column; NULL when the parent or the member is NULL."""
    return as_col(c).getField(field)


def surrogate_key() -> Column:
    """A fresh random version-4 UUID text per row, independent for every call and every run."""
    return F.expr("uuid()")


def version_priority(c: Column | str, versions: Sequence[str] = PREFERRED_VERSIONS) -> Column:
    """Priority of a form version: 1 for the first listed version, 2 for the second and so on.

    Anything else, NULL included, shares the last place (2 with the default pair), so that a
    choice between ``Current`` and everything else reads as 1 versus 2. Comparison is exact:
    ``'current'`` and ``'Current '`` are not ``'Current'``.
    """
    c = as_col(c)
    rank = F.lit(max(len(versions), 2))
    for i, v in reversed(list(enumerate(versions, start=1))):
        rank = F.when(c == F.lit(v), F.lit(i)).otherwise(rank)
    return rank.cast("int")


def round_half_up(c: Column | str, scale: int = 0) -> Column:
    """Round halves away from zero on the shortest decimal text of the double; stays double."""
    return F.round(as_col(c), scale).cast("double")


def rows_to_json(columns: Sequence[str] | None = None) -> Column:
    """JSON object text of a row with its NULL fields left out."""
    cols = [F.col(c) for c in columns] if columns else [F.col("*")]
    return F.to_json(F.struct(*cols))
