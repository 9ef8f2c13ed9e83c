"""Licence notices in texts, found through a positional index of the licences' rarest words.

Each template is a notice with a key phrase that must stand in it word for word. Over the whole corpus
it is counted how many texts hold each licence word; a template is looked up by its rarest one. Where
that word stands in a text, the notice's other words are matched by their relative position, and the
key phrase is verified. All of it is column expressions, so a text never leaves the row it is in.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: ASCII letters and digits and everything beyond ASCII, after lower-casing A-Z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Short names of licences: each place where one stands counts.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, notice and the key phrase that must stand in it.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("mpl-2.0", "mozilla public license version 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose",
     "use copy modify and or distribute this software"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
)
TEMPLATES = [(label, name.split(), name.split(), True) for name, label in NAMES.items()] + [
    (label, notice.split(), phrase.split(), False) for label, notice, phrase in NOTICES
]


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed only once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_counts(texts: DataFrame, text: str = "text") -> dict[str, int]:
    """How many texts hold each word of a key phrase; at most as many entries as the templates have words."""
    sought = sorted({w for _, _, phrase, _ in TEMPLATES for w in phrase})
    held = F.array_intersect(words(F.col(text)), F.array(*map(F.lit, sought)))
    rows = texts.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in sought} | {r["word"]: r["count"] for r in rows}


def postings(counts: dict[str, int]) -> dict[str, list[Column]]:
    """The templates by the rarest word of their key phrase, each with that word's place in the notice."""
    found: dict[str, list[Column]] = {}
    for label, notice, phrase, name in TEMPLATES:
        at = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
        rarest = min(phrase, key=lambda w: (counts[w], w))
        found.setdefault(rarest, []).append(
            F.struct(
                F.lit(label).alias("label"),
                F.lit(name).alias("name"),
                F.lit(at + phrase.index(rarest)).alias("place"),
                F.lit(at).alias("phrase_at"),
                F.array(*map(F.lit, phrase)).alias("phrase"),
                F.array(*map(F.lit, notice)).alias("notice"),
            )
        )
    return found


def license_places(text: Column, counts: dict[str, int]) -> Column:
    """Struct of ``n_words`` and ``places``: label, name, start and share of every licence notice in a text.

    ``start`` is the number of the word, from 0, where the notice (or short name) begins; it can be
    negative when only the key phrase stands at the start of a text. ``share`` is the part of the
    notice's words that stand in place. An empty or NULL text has no words and no places.
    """
    index = postings(counts)

    def at(found: Column) -> Column:
        def candidates(i: Column) -> Column:
            case = F.lit(None)
            for word, templates in index.items():
                case = F.when(F.get(found, i) == word, F.array(*templates)).otherwise(case)
            return F.transform(case, lambda t: F.struct(t.alias("t"), (i - t["place"]).alias("start")))

        def stands(c: Column) -> Column:
            begin = c["start"] + c["t"]["phrase_at"]
            return (begin >= 0) & (F.slice(found, F.greatest(begin, F.lit(0)) + 1, F.size(c["t"]["phrase"])) == c["t"]["phrase"])

        def described(c: Column) -> Column:
            notice = c["t"]["notice"]
            held = F.filter(
                F.sequence(F.lit(0), F.size(notice) - 1),
                lambda k: (c["start"] + k >= 0) & (F.get(found, F.greatest(c["start"] + k, F.lit(0))) == F.get(notice, k)),
            )
            return F.struct(
                c["t"]["label"].alias("label"), c["t"]["name"].alias("name"), c["start"].cast("long").alias("start"),
                (F.size(held) / F.size(notice)).alias("share"),
            )

        rare = F.filter(F.sequence(F.lit(0), F.size(found)), lambda i: F.get(found, i).isin(*index))
        return F.transform(F.filter(F.flatten(F.transform(rare, candidates)), stands), described)

    return once(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), at(w).alias("places")))


def license_labels(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with the column ``licenses``: word count, places, labels and score of each text.

    ``name_labels`` are those of short names alone and ``labels`` those of all notices, each distinct,
    sorted and joined by commas; ``n_names``, ``first_word`` and ``last_word`` count and bound the
    places of short names; ``score`` is the largest share of a notice found, 0 without any.
    """
    found = once(license_places(F.col(text), word_counts(texts, text)), summary)
    return texts.withColumn("licenses", found)


def summary(found: Column) -> Column:
    places = found["places"]
    names = F.filter(places, lambda p: p["name"])
    joined = lambda of: F.array_join(F.array_sort(F.array_distinct(of["label"])), ",")
    return F.struct(
        found["n_words"].alias("n_words"),
        F.size(names).cast("long").alias("n_names"),
        F.array_min(names["start"]).alias("first_word"),
        F.array_max(names["start"]).alias("last_word"),
        joined(names).alias("name_labels"),
        joined(places).alias("labels"),
        F.coalesce(F.array_max(places["share"]), F.lit(0.0)).alias("score"),
        places.alias("places"),
    )
