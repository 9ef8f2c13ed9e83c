"""Ids of whole texts from a tokenizer file, encoding every distinct word once per task.

If the file takes texts in lower case and every run of letters for itself, a word is one such run: "The",
"the," and "(the" then share the ids of "the". Otherwise it is whatever stands between white space.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Distinct words whose ids a Python worker keeps, and bytes of text taken together.
KEPT_WORDS, RUN_BYTES = 1 << 21, 1 << 23

#: What a file says that takes texts in lower case, and runs of letters for themselves unless an apostrophe precedes.
LOWER = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
RUNS = {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True}
BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}

SPACE, LETTER, DIGIT, MARK, ANY = 0, 1, 2, 4, 7
SMALL = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words:
    """Ids of single words, kept as one flat array with each word's place in it."""

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, file = Tokenizer.from_str(model), json.loads(model)
        added = [t["content"] for t in file["added_tokens"]]
        self.runs = file["normalizer"] == LOWER and file["pre_tokenizer"] == {"type": "Sequence", "pretokenizers": [RUNS, BYTES]}
        self.runs = self.runs and not any(t.isalpha() for t in added)
        # An added token counts only as it is written, and a capital letter may have no form of its own with the mark after it.
        self.cased = "|".join([r"[A-Z]\p{M}", *(f"(?i:{re.escape(t)})" for t in added)])
        self.kinds = np.full(256, ANY, np.uint8)  # words are cut between bytes whose kinds share no bit
        self.kinds[list(b" \t\n\v\f\r")] = SPACE
        if self.runs:
            whole = {"'", *"".join(added)}  # contractions and added tokens stay in one word
            for c in map(chr, range(33, 127)):
                if c.isalpha() or c not in whole:
                    self.kinds[ord(c)] = LETTER if c.isalpha() else DIGIT if c.isdigit() else MARK
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.flat, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> np.ndarray:
        """The places of ``words``; the ids of place p are ``flat[starts[p] : starts[p + 1]]``."""
        if len(self.places) > KEPT_WORDS:
            self.clear()
        fresh = [w for w in words if w not in self.places]
        if fresh:
            # Nothing but the model changes a run of small letters, and asking it directly takes a quarter of the time.
            small, other, model = [], [], self.tokenizer.model
            for w in fresh:
                (small if self.runs and w.isascii() and w.isalpha() and w.islower() else other).append(w)
            ids = [[t.id for t in model.tokenize(w)] for w in small]
            ids += [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
            self.places.update(zip(small + other, range(len(self.places), len(self.places) + len(fresh))))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(i) for i in ids]))
            self.flat = np.append(self.flat, np.fromiter((i for own in ids for i in own), np.uint32))
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts one after the other, and where each text's words start (and the last one's end)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        kinds = self.kinds[data]
        solid, first = kinds != SPACE, np.ones(len(data) + 1, bool)
        first[1:-1] = kinds[1:] & kinds[:-1] == 0
        first[bounds] = True
        first = first[:-1]
        if self.runs:
            written, data = data, SMALL[data]
            for row in np.flatnonzero(pc.match_substring_regex(texts, self.cased).to_numpy(zero_copy_only=False)):
                own = slice(bounds[row], bounds[row + 1])
                data[own] = written[own]
        held = data[solid]
        starts = np.append(np.flatnonzero(first[solid]), len(held))
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(held))
        return words, np.searchsorted(np.flatnonzero(first & solid), bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids start (and the last one's end)."""
        words, bounds = self.cut(texts)
        coded = words.dictionary_encode()
        place = self.learn(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        n = (self.starts[1:] - self.starts[:-1])[place]
        ends = np.append(0, np.cumsum(n))
        ids = self.flat[np.repeat(self.starts[place] - ends[:-1], n) + np.arange(ends[-1])]
        return ids, ends[bounds]


class Kept(dict):
    """Words by model. A Python worker keeps its own for later tasks, so they are never sent to one."""

    def __reduce__(self):
        return Kept, ()


_kept = Kept()


class TokenIds:
    """Encodes texts inside tasks with a tokenizer file that was read once on Spark's driver.

    The tokenizer must treat white space as a mere end of a word, so that a text's ids are those of its
    words one after the other.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
            model = file.read()
        self.model, self.digest = spark.sparkContext.broadcast(model), sha256(model.encode()).digest()

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) of every text in order; NULL counts as empty."""
        if self.digest not in _kept:
            _kept.clear()
            _kept[self.digest] = Words(self.model.value)
        words = _kept[self.digest]
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + RUN_BYTES, "right")))
            ids, starts = words.encode(texts[start:end])
            for row in range(end - start):
                yield start + row, ids[starts[row] : starts[row + 1]]
            start = end
