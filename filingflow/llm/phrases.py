"""Phrases whose words stand together more often than chance, mined from a suffix tree built in parts.

The tree holds the words that follow each place of the texts, up to the longest phrase wanted. It is cut
vertically: a first pass over the texts counts the places by first word, and first words are put into
groups whose places fit the memory of a task. A second pass sends every group its suffixes, counted ahead
within each batch of texts, and each group builds its part of the tree on its own. The suffixes are the
leaves, and a phrase occurs as often as the leaves below it say.

First words too frequent for one group are spread over several by the whole suffix; the counts that such
groups have of a phrase are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm import hashing
from filingflow.session import shared_dir

#: Places that one group may hold, and the number of classes that first words are counted in.
BUDGET, CLASSES = 1 << 19, 1 << 16
#: Bytes of text taken together.
RUN_BYTES = 1 << 22
UNKNOWN = "und"
COUNTS = "lang string, phrase string, words int, n long, whole boolean"

#: Byte table: A-Z in lower case, and a line break for every character that ends a piece of text.
READ = np.arange(256, dtype=np.uint8)
READ[65:91] += 32
READ[list(b".,;:!?\n\v\f\r")] = 10


class Words(NamedTuple):
    """The words of a run of texts: their number in ``names``, their piece of text, and their language."""

    names: pa.Array
    word: np.ndarray
    piece: np.ndarray
    lang: np.ndarray


def words(texts: pa.Array, lang: np.ndarray) -> Words:
    """All words of the texts in order; words of one piece have the same ``piece``."""
    data, starts = hashing.utf8(texts)
    read = pa.py_buffer(READ[data[starts[0] : starts[-1]]])
    lines = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(starts - starts[0]), read)
    pieces = pc.split_pattern(lines, "\n")
    split = pc.ascii_split_whitespace(pieces.values)
    found = split.values
    piece = np.repeat(np.arange(len(split)), split.value_lengths().to_numpy())
    held = pc.binary_length(found).to_numpy() > 0
    coded = found.filter(pa.array(held)).dictionary_encode()
    lang = np.repeat(lang, pieces.value_lengths().to_numpy())
    return Words(coded.dictionary.cast(pa.string()), coded.indices.to_numpy().astype(np.int64), piece[held], lang[piece[held]])


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    """(languages, words) of runs of rows of about ``RUN_BYTES``."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + RUN_BYTES, "right")))
            yield langs.dictionary, words(batch["text"][start:end], langs.indices.to_numpy()[start:end])
            start = end


def hashed(texts: pa.Array) -> np.ndarray:
    """A hash of every text that is the same in all tasks."""
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places by the class of their first word."""
    sizes = np.zeros(CLASSES, np.int64)
    for _, found in runs(batches):
        counts = np.bincount(found.word, minlength=len(found.names))
        np.add.at(sizes, (hashed(found.names) % CLASSES).astype(np.int64), counts)
    held = np.flatnonzero(sizes)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sizes[held])], ["class", "n"])


class Groups:
    """The groups that first words are put into: several small classes to one group, or several groups to a large class."""

    def __init__(self, sizes: np.ndarray, budget: int):
        self.parts = -(-sizes // budget)
        small = np.where(self.parts > 1, 0, sizes)
        self.first = (np.cumsum(small) - small) // budget
        wide = np.where(self.parts > 1, self.parts, 0)
        self.first = np.where(wide > 0, self.first[-1] + 1 + np.cumsum(wide) - wide, self.first)

    def of(self, first_word: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each suffix, by hashes of its first word and of all of it, and whether that has all suffixes of the word."""
        own = (first_word % CLASSES).astype(np.int64)
        parts = np.maximum(self.parts[own], 1)
        return self.first[own] + (suffix % parts.astype(np.uint64)).astype(np.int64), parts == 1


def suffixes(found: Words, langs: pa.Array, groups: Groups, longest: int) -> pa.RecordBatch:
    """The distinct suffixes of a run, cut to ``longest`` words or the end of their piece, with their numbers."""
    none = len(found.names)
    word, piece = np.append(found.word, np.full(longest, none)), np.append(found.piece, np.full(longest, -1))
    total = len(found.word)
    code, first = found.lang.astype(np.int64), np.arange(total)
    for k in range(longest):
        inside = piece[k : k + total] == found.piece
        code = code * (none + 1) + np.where(inside, word[k : k + total], none)
        _, first, code, counts = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
    hashes = np.append(hashed(found.names), np.uint64(0))
    parts, whole = [], np.zeros(len(first), np.uint64)
    for k in range(longest):
        at = np.where(piece[first + k] == found.piece[first], word[first + k], none)
        parts.append(found.names.take(pa.array(at, mask=at == none)))
        whole = hashing.mixed(whole + hashes[at])
    group, complete = groups.of(hashes[word[first]], whole)
    lang = found.lang[first]
    order = np.lexsort((lang, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1) | np.diff(lang[order], prepend=-1))
    texts = pc.binary_join_element_wise(*parts, " ", null_handling="skip").take(pa.array(order))
    packed = [pack(texts[a:b], counts[order[a:b]]) for a, b in zip(starts, [*starts[1:], len(order)])]
    held = order[starts]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(group[held]), pa.array(complete[held]), langs.take(pa.array(lang[held])), pa.array(np.diff(starts, append=len(order))),
            pa.array([size for size, _ in packed], pa.int64()), pa.array([leaves for _, leaves in packed], pa.binary()),
        ],
        ["group", "complete", "lang", "held", "size", "leaves"],
    )


def pack(texts: pa.Array, counts: np.ndarray) -> tuple[int, bytes]:
    """Suffixes and their numbers as compressed bytes, with the size before; neighbours start alike and take little room."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.diff(ends).tobytes() + counts.astype(np.int32).tobytes() + texts.buffers()[2][int(ends[0]) : int(ends[-1])].to_pybytes()
    return len(raw), pa.compress(raw, "zstd", asbytes=True)


def unpack(packed: pa.Table) -> pa.Table:
    """(lang, complete, suffix, n) of every leaf in packed rows."""
    lengths, counts, texts = [], [], []
    held = packed["held"].to_numpy()
    for n, size, leaves in zip(held.tolist(), packed["size"].to_pylist(), packed["leaves"]):
        raw = pa.decompress(leaves.as_buffer(), size, "zstd", asbytes=True)
        lengths.append(np.frombuffer(raw, np.int32, n))
        counts.append(np.frombuffer(raw, np.int32, n, 4 * n))
        texts.append(raw[8 * n :])
    ends = np.append(0, np.cumsum(np.concatenate(lengths))).astype(np.int32)
    row = pa.array(np.repeat(np.arange(len(packed)), held))
    return pa.table({
        "lang": packed["lang"].take(row), "complete": packed["complete"].take(row),
        "suffix": pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(b"".join(texts))),
        "n": np.concatenate(counts).astype(np.int64),
    })


def subtree(packed: pa.Table, longest: int, least: int) -> pa.Table:
    """How often each phrase at the start of a group's suffixes occurs, and all places by language as an empty phrase.

    Phrases that the group has all occurrences of are left out below ``least``. Those of ``longest`` words
    are whole suffixes, so one group always has them all.
    """
    leaves = unpack(packed)
    split = pc.split_pattern(leaves["suffix"].combine_chunks(), " ")
    size = split.value_lengths().to_numpy()
    words, starts = split.values, split.offsets.to_numpy()[:-1]
    keys = ["lang", "complete"]
    level = leaves.select([*keys, "n"])
    levels = [(0, level.group_by(keys).aggregate([("n", "sum")]))]
    nodes = []
    for k in range(longest):
        nodes.append(words.take(pa.array(np.minimum(starts + k, max(len(words) - 1, 0)))))
        kept = pa.array(size > k)
        phrase = pc.binary_join_element_wise(*nodes, " ").filter(kept)
        level = leaves.select([*keys, "n"]).filter(kept).append_column("phrase", phrase)
        level = level.group_by([*keys, "phrase"]).aggregate([("n", "sum")])
        often = pc.greater_equal(level["n_sum"], least)
        levels.append((k + 1, level.filter(often if k + 1 == longest else pc.or_(pc.invert(level["complete"]), often))))
    tables = [
        pa.table({
            "lang": t["lang"], "phrase": t["phrase"] if k else pa.array([""] * len(t), pa.string()),
            "words": pa.array(np.full(len(t), k, np.int32)), "n": t["n_sum"], "whole": t["complete"],
        })
        for k, t in levels
    ]
    return pa.concat_tables(tables)


def phrase_counts(documents: DataFrame, longest: int, least: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, phrase, words, n) of every phrase that occurs at least ``least`` times; the empty phrase counts all words."""
    rows = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).cast("string").alias("text"))
    sizes = np.zeros(CLASSES, np.int64)
    for number, n in rows.mapInArrow(class_sizes, "class long, n long").groupBy("class").agg(F.sum("n")).collect():
        sizes[number] = n
    groups = Groups(sizes, BUDGET)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, found in runs(batches):
            yield suffixes(found, langs, groups, longest)

    leaves = rows.mapInArrow(dealt, "group long, complete boolean, lang string, held long, size long, leaves binary")
    nodes = leaves.groupBy("group").applyInArrow(lambda t: subtree(t, longest, least), COUNTS)
    counts = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(
    documents: DataFrame, *, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose words belong together most.

    Words stand between spaces or tabs, in lower case for A to Z; phrases of 2 to ``longest`` words do not
    reach over punctuation or line ends. A phrase occurs ``a`` times, at least ``least``. Cutting it in two
    gives parts that occur ``l`` and ``r`` times, and a score of a * a / (l * r) in millionths, rounded
    down; its weakest cut counts, of equal ones the first. ``n`` is the number of all words of the language.
    A phrase is left out if a longer one with its words occurs at least ``covered`` percent as often.

    Ranks go by score, then ``a``, both descending, then by the phrase's bytes. A NULL language counts as
    ``und``, and a NULL text as empty. Repeated rows count each time. Other columns are not read.
    """
    shared_dir(documents.sparkSession)
    counts = phrase_counts(documents, longest, least, lang, text).checkpoint()
    known = counts.where("words > 0")
    split = known.where("words > 1").withColumn("split", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("split", start, size), " ")
    cuts = split.select("lang", "phrase", F.col("n").alias("a"), "words", "split", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    weakest = F.min(F.struct(score("a", "l", "r").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("cut"))
    places = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: part(start, size)),
        )
    )
    longer = split.where("words > 2").select("lang", F.explode(places).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (
        scored.join(longer, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )
    total = counts.where("words = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def score(a: str, left: str, right: str) -> Column:
    """``a * a / (left * right)`` in millionths, rounded down, exact for counts of up to 15 digits."""
    wide = lambda name: f"cast({name} as decimal(15,0))"
    return F.expr(f"({wide(a)} * {wide(a)} * cast(1000000 as decimal(7,0))) div ({wide(left)} * {wide(right)})")
