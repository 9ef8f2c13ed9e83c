"""Secrets in texts: strong patterns, and weak parts that only count together.

Assigned secrets, access identifiers and long hexadecimal strings are reported wherever they stand.
Other parts of a credential are common on their own: a login name, a random-looking string, an
endpoint. These are joined by their intervals: a weak secret is reported when an identifier stands
within ``SCOPE`` characters, and a login or an endpoint when the secret it belongs to does. All of it is
column expressions, so a text never leaves the row it is in, and the work on a text with n matches grows
as n log n.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the least length of its match (or of the value that it assigns).
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
LOGIN = r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{24,}={0,2}(?![A-Za-z0-9+/_=-])"
ENDPOINT = r"(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9._:-]+"
KINDS = ("assign", "access", "hex", "login", "opaque", "endpoint")
STRONG = KINDS[:3]
LEAST_VALUE = 8
#: Most characters between the parts of one credential.
SCOPE = 300
#: Characters that a text is cut into for redaction.
BLOCK = 4096
SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under ``combine``, which gets NULL where nothing comes before.

    Each step doubles the reach of every place, so an array of n values takes log2(n) passes.
    """

    def totals(values: Column) -> Column:
        steps = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda step: step < F.size(values))
        return F.aggregate(steps, values, lambda done, step: F.transform(done, lambda x, at: combine(x, F.get(done, at - step))))

    return let(values, totals)


def spans(text: Column, kind: str, pattern: str) -> Column:
    """Start and end, in characters, of the leftmost non-overlapping matches of a pattern."""

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        lengths = F.zip_with(found, gaps, lambda m, gap: (F.length(gap) + F.length(m)).cast("bigint"))
        ends = running(lengths, lambda x, before: x + F.coalesce(before, F.lit(0)))

        def span(m: Column, end: Column) -> Column:
            made = F.struct((end - F.length(m)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
            return F.when(F.length(F.regexp_extract(m, pattern, 2)) >= LEAST_VALUE, made) if kind == "assign" else made

        return F.when(F.size(found) == 0, F.array().cast(SPANS)).otherwise(F.array_compact(F.zip_with(found, ends, span)))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def near(found: Column, others: Column) -> Column:
    """The spans that have one of ``others`` apart from them, with at most ``SCOPE`` characters between.

    Both are put in order of position, so each span looks only at the nearest one on either side.
    """

    def beside(marked: Column, place: Callable[[Column], Column], mark: Callable[[Column], Column]) -> Column:
        event = lambda at, rank, other, m: F.struct(
            at.alias("at"), F.lit(rank).alias("rank"), other.cast("bigint").alias("other"), m["span"].alias("span"), m["near"].alias("near")
        )
        none = {"span": F.lit(None).cast(SPANS[6:-1]), "near": F.lit(False)}
        events = F.concat(
            F.transform(others, lambda o: event(mark(o), 0, mark(o), none)),
            F.transform(marked, lambda m: event(place(m["span"]), 1, F.lit(None), m)),
        )

        def linked(events: Column) -> Column:
            last = running(F.transform(events, lambda e: e["other"]), F.greatest)
            seen = lambda e, o: F.struct(
                e["span"].alias("span"), (e["near"] | F.coalesce(e["at"] - o <= SCOPE, F.lit(False))).alias("near")
            )
            return F.filter(F.zip_with(events, last, seen), lambda m: m["span"].isNotNull())

        return let(F.array_sort(events), linked)

    marked = F.transform(found, lambda s: F.struct(s.alias("span"), F.lit(False).alias("near")))
    after = beside(marked, lambda s: s["start"], lambda o: o["end"])
    both = beside(after, lambda s: -s["end"], lambda o: -o["start"])
    return F.when((F.size(found) == 0) | (F.size(others) == 0), F.array().cast(SPANS)).otherwise(
        F.transform(F.filter(both, lambda m: m["near"]), lambda m: m["span"])
    )


def with_credentials(rows: DataFrame, text: Column, found: str = "found") -> DataFrame:
    """``rows`` with all reported spans of ``text`` in the column ``found``, which must be a new name.

    Spans are structs of start, rank, end and kind, by start and kind. Offsets count characters from 0
    and ``end`` is exclusive. Spans of different kinds may overlap. An empty or NULL text has none. The
    column is built up in steps, so that each part is worked out once, and weak ones only where needed.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(SPANS)
    f = lambda name: F.col(found)[name]

    def step(rows: DataFrame, **parts: Column) -> DataFrame:
        return rows.withColumn(found, F.struct(*(part.alias(name) for name, part in parts.items())))

    strong = F.concat(spans(text, "assign", ASSIGNED), spans(text, "access", ACCESS), spans(text, "hex", HEXADECIMAL))
    rows = step(rows, strong=strong, logins=spans(text, "login", LOGIN))
    access = lambda s: s["kind"] == "access"
    rows = step(
        rows, strong=f("strong"), logins=f("logins"), identifiers=F.concat(f("logins"), F.filter(f("strong"), access)),
        secrets=F.filter(f("strong"), lambda s: ~access(s)),
    )
    named = F.size(f("identifiers")) > 0
    rows = step(
        rows, strong=f("strong"), logins=f("logins"), identifiers=f("identifiers"), secrets=f("secrets"),
        opaque=F.when(named, spans(text, "opaque", OPAQUE)).otherwise(none),
    )
    rows = step(
        rows, strong=f("strong"), logins=f("logins"), identifiers=f("identifiers"), secrets=f("secrets"),
        opaque=near(f("opaque"), f("identifiers")),
    )
    secrets = F.concat(f("secrets"), f("opaque"))
    linked = (F.size(f("identifiers")) > 0) & (F.size(secrets) > 0)
    rows = step(
        rows, strong=F.concat(f("strong"), f("opaque")), logins=f("logins"), identifiers=f("identifiers"), secrets=secrets,
        endpoints=F.when(linked, spans(text, "endpoint", ENDPOINT)).otherwise(none),
    )
    rows = step(
        rows, strong=f("strong"), logins=near(f("logins"), f("secrets")), identifiers=f("identifiers"),
        endpoints=near(f("endpoints"), f("secrets")),
    )
    endpoints = near(f("endpoints"), f("identifiers"))
    return rows.withColumn(found, F.array_sort(F.concat(f("strong"), f("logins"), endpoints)))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one.

    The text is cut into blocks first, as finding a place in a text means reading it from its start.
    """
    block = lambda at: F.floor(at / BLOCK).cast("int")

    def replaced(x: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            held = F.slice(x["blocks"], block(start) + 1, block(end) - block(start) + 1)
            return F.substring(F.array_join(held, ""), (start % BLOCK + 1).cast("int"), (end - start).cast("int"))

        def piece(s: Column, i: Column) -> Column:
            at = F.coalesce(F.get(x["ends"], i - 1), F.lit(0).cast("bigint"))
            return F.when(s["start"] < at, "").otherwise(F.concat(between(at, s["start"]), F.lit("["), s["kind"], F.lit("]")))

        rest = between(F.element_at(x["ends"], -1), F.length(text).cast("bigint"))
        return F.concat(F.array_join(F.transform(found, piece), ""), rest)

    blocks = F.transform(F.sequence(F.lit(0), block(F.length(text))), lambda k: F.substring(text, k * BLOCK + 1, F.lit(BLOCK)))
    ends = running(F.transform(found, lambda s: s["end"]), F.greatest)
    return F.when(F.size(found) == 0, text).otherwise(let(F.struct(blocks.alias("blocks"), ends.alias("ends")), replaced))
