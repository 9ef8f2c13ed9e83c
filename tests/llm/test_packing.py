"""Packing token ids into sequences: whole texts, no gaps, few sequences."""

from __future__ import annotations

import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filingflow.llm import packing
from filingflow.llm.token_ids import TokenIds, Words


def sequences(rows):
    """Rows by sequence, after checking that each sequence is filled from 0 without a gap."""
    found = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        own = found.setdefault(r["sequence_id"], [])
        assert r["offset"] == (own[-1]["offset"] + own[-1]["length"] if own else 0)
        own.append(r)
    return found


def best_fit(counts):
    """Sequences needed when pieces go one by one, the longest first, where the least room is left."""
    gaps, n = np.zeros_like(counts), 0
    for length in range(len(counts) - 1, 0, -1):
        for _ in range(counts[length]):
            fitting = np.flatnonzero(gaps[length:])
            gap = length + fitting[0] if len(fitting) else len(counts) - 1
            gaps[gap] -= len(fitting) > 0
            n += not len(fitting)
            gaps[gap - length] += 1
    return n


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_piece_once_and_little_room(seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(0, 2 + 40 * (seed % 3), 65) * (rng.random(65) < 0.7)
    counts[0] = 0
    plan = packing.planned(counts)
    used, filled = np.zeros_like(counts), {}
    for p in plan:
        assert p.first == used[p.length]
        used[p.length] += p.each * p.times
        for k in range(p.times):
            assert filled.get(p.sequence + k, 0) == p.offset
            filled[p.sequence + k] = p.offset + p.each * p.length
    assert (used == counts).all() and max(filled.values(), default=0) <= 64
    assert len(filled) <= best_fit(counts) + 1


def test_lengths_that_fit_exactly_leave_no_room():
    counts = np.zeros(101, np.int64)
    for own in ((60, 40), (50, 30, 20), (55, 25, 15, 5), (100,)):
        for n in own:
            counts[n] += 1000
    plan = packing.planned(counts)
    assert max(p.sequence + p.times for p in plan) == 4000


def test_pieces_keep_their_columns(spark):
    rows = spark.range(0, 3000, 1, 5).select("id", (F.col("id") % 7 * 9 + 1).alias("length"), F.lit("x").alias("offset"), F.lit(1).alias("n"), F.lit(2).alias("part"))
    found = packing.packed(rows, capacity=64)
    assert found.columns == ["id", "length", "n", "part", "sequence_id", "offset"]
    found = found.collect()
    assert sorted(r["id"] for r in found) == list(range(3000))
    assert len(sequences(found)) <= best_fit(np.bincount([r["length"] for r in found], minlength=65)) + 1
    assert packing.packed(rows.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_texts_come_whole(spark):
    from tokenizers import Tokenizer

    texts = ["Hello, World!", None, "", "  \t\n ", "it's a\vtest\fof spaces\u0085here", "<|endoftext|> ÀΣ ́x", "word " * 9000, "x" * 5000, "Hello, World!"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    found = packing.packed(packing.pieces(table, TokenIds(spark))).collect()
    sequences(found)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        cut = [ids[at : at + packing.CAPACITY] for at in range(0, len(ids), packing.CAPACITY)]
        own = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found if r["doc_id"] == i)
        assert own == [(k, k * packing.CAPACITY, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cut)]


def tokenizer_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_all_forms_of_a_word_are_encoded_once():
    words = Words(tokenizer_file())
    words.encode(pa.array(["The cat, (the) CAT. the!", "cat: THE; Cat? the-cat"]))
    assert sorted(w for w in words.places if any(map(str.isalpha, w))) == ["cat", "the"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
@pytest.mark.parametrize("lower", [True, False])
def test_ids_are_those_of_the_whole_text(lower):
    file = json.loads(tokenizer_file())
    if not lower:
        file["normalizer"]["normalizers"].pop()
    words = Words(json.dumps(file))
    # Made-up texts of characters that change with their neighbours: T and a diaeresis are one letter only when small.
    parts = [*"aAsStTrRlL'' \t\v\n,.|<>159-_\x00\x7f", "<|endoftext|>", "<|ENDOFTEXT|>", "'LL", "\u0308", "\u0301", "\u0338", *"éÉΣςİſ中한²Ⅷ\u212a\u0085\u00a0\u037e"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(30_000)]
    ids, starts = words.encode(pa.array(texts)[10_000:])
    whole = words.tokenizer.encode_batch_fast(texts[10_000:], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [e.ids for e in whole]
