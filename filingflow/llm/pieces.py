"""SentencePiece encoding and decoding by streaming Viterbi over the vocabulary's pieces.

The encoder walks a text once. At every place it keeps the last piece of the best way to get there, and
looks back no further than the longest piece. As soon as all ways that can still be extended run through
one place, the ids up to it are final and leave memory, so a text of any length needs a small window.

The vocabularies read here were built by merging pairs. Their encoding is the one path on which merging
would leave every two neighbouring pieces apart, so the step from a piece to the next is allowed only
then, and just one way survives at each place. Ids equal those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
import re
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

SPACE = "▁"
#: A word without the first of the spaces before it: no piece of the vocabulary reaches over the end of one.
WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]+|{SPACE}*)")
#: Longest word whose ids are kept for the next time it occurs, and the number of words kept.
KEPT_LENGTH, KEPT_WORDS = 24, 1 << 20
#: Characters of text encoded together.
BATCH = 1 << 23
#: Places walked between two looks for ids that are final.
STRIDE = 64


#: A piece with its length, and whether it may follow another piece, as far as that is known.
End = tuple[int, str, dict[str | None, bool]]


class State(NamedTuple):
    """What the characters read so far allow: the longest ``tail`` of them that starts a piece, the states
    ``after`` one more character, and the ``pieces`` that end here, the longest first."""

    tail: str
    after: dict[str, State]
    pieces: list[End]


class Vocabulary:
    """The pieces of one model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        read = SentencePieceProcessor(model_proto=model)
        size = read.get_piece_size()
        self.pieces = [read.id_to_piece(i) for i in range(size)]
        special = [read.is_control(i) or read.is_unknown(i) or read.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.ranks = {p: -read.get_score(i) for p, i in self.ids.items()}
        self.packed = {p: np.int32(i).tobytes() for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.bytes = [read.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.plain = [
            b"" if special[i] and not read.is_byte(i) else self.pieces[i].replace(SPACE, " ").encode()
            for i in range(size)
        ]
        for b, i in enumerate(self.bytes):
            self.plain[i] = bytes([b])
        self.plain = pa.array(self.plain, pa.binary())
        self.made: dict[str, tuple[str, str] | None] = {}
        self.words: dict[str, bytes] = {}
        self.starts = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.forget()

    def forget(self) -> None:
        """Start anew with what is found out about neighbouring characters and pieces."""
        self.states: dict[str, State] = {}
        self.ends: dict[str, End] = {}
        self.found = 0
        #: The word walked last and its table and states, which a word that starts alike continues.
        self.text, self.last, self.passed = "", [""], [State("", {}, [])]

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes a piece when its characters are merged, the best-ranked pair first.

        None if merging stops before it makes the piece, which then never occurs.
        """
        known = self.made.get(piece, self)
        if known is self:
            parts, known = list(piece), None
            while len(parts) > 1:
                ranked = [(self.ranks[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.ranks]
                if not ranked:
                    known = None
                    break
                i = min(ranked)[1]
                known = parts[i], parts[i + 1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.made[piece] = known
        return known

    def apart(self, before: str, piece: str) -> bool:
        """Whether merging leaves two neighbouring pieces apart.

        Their merges are undone, the latest first. If the parts that then meet between them could have
        been merged before the one just undone, the two pieces would not have come about.
        """
        latest = float("inf")
        while True:
            if self.ranks.get(before + piece, latest) < latest:
                return False
            left = self.ranks[before] if len(before) > 1 else -1
            right = self.ranks[piece] if len(piece) > 1 else -1
            if left < 0 and right < 0:
                return True
            halves = self.halves(before if left > right else piece)
            if halves is None:
                return False
            if left > right:
                latest, before = left, halves[1]
            else:  # among equals the leftmost merge comes first
                latest, piece = right + 0.5, halves[0]

    def step(self, state: State, char: str) -> State:
        """The state that ``char`` leads to; the answer is kept."""
        tail = state.tail + char
        while len(tail) > 1 and tail not in self.starts:
            tail = tail[1:]
        if tail not in self.states:
            pieces = [p for n in range(len(tail)) if len(p := tail[n:]) == 1 or p in self.ids]
            self.states[tail] = State(tail, {}, [self.ends.setdefault(p, (len(p), p, {"": True, None: False})) for p in pieces])
        self.found += 1
        state.after[char] = self.states[tail]
        return self.states[tail]

    def walk(self, text: str) -> bytes:
        """Ids of a text without white space to normalise, as 32-bit integers."""
        out: list[bytes] = []
        whole, window = True, STRIDE + self.longest
        same = len(os.path.commonprefix((text, self.text)))
        last = self.last[: same + 1]  # the piece that ends at each place of the window
        passed = self.passed[: same + 1]
        state = passed[-1]
        for char in text[same:]:
            state = state.after.get(char) or self.step(state, char)
            passed.append(state)
            for length, piece, follows in state.pieces:
                if length > len(last):
                    continue
                before = last[-length]
                known = follows.get(before)
                if known is None:
                    known = follows[before] = self.apart(before, piece)
                    self.found += 1
                if known:
                    last.append(piece)
                    break
            else:
                last.append(None)
            if len(last) > window:
                end = len(last) - 1
                places = {i for i in range(end - self.longest + 1, end + 1) if last[i] is not None}
                while len(places) > 1:
                    far = max(places)
                    places.remove(far)
                    places.add(far - len(last[far]))
                common = places.pop()
                if common > 0:
                    self.commit(last, common, out)
                    last, passed, whole = last[common:], [], False
        self.commit(last, len(last) - 1, out)
        if whole:
            self.text, self.last, self.passed = text, last, passed
        return b"".join(out)

    def commit(self, last: list[str | None], end: int, out: list[bytes]) -> None:
        """Append the ids of the way to ``end``; a character without a piece becomes its bytes."""
        way = []
        while end > 0:
            way.append(piece := last[end])
            end -= len(piece)
        way.reverse()
        for piece in way:
            out.append(self.packed.get(piece) or np.array([self.bytes[b] for b in piece.encode()], np.int32).tobytes())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as 32-bit integers; an empty text has none."""
        words = pc.split_pattern(pa.array(map(spaced, texts), pa.large_string()), " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        if self.found > KEPT_WORDS:
            self.forget()
        ids = self.words
        fresh = sorted(word for word in distinct if word not in ids)
        for word in fresh:
            ids[word] = self.walk(SPACE + word)
        found = pa.array(map(ids.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        for word in fresh:
            if len(word) > KEPT_LENGTH:
                del ids[word]
        _, places, flat = found.buffers()
        ends = np.frombuffer(places, np.int64)[words.offsets.to_numpy()].tolist() if len(found) else [0] * (len(texts) + 1)
        flat = memoryview(flat or b"")
        return [bytes(flat[start:end]) for start, end in zip(ends, ends[1:])]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids, without the space that encoding puts in front; NULL for NULL."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self.plain.take(ids.values), mask=ids.is_null())
        texts = pc.binary_join(pieces, b"").to_pylist()
        return pa.array([t if t is None else t.removeprefix(b" ").decode("utf-8", "replace") for t in texts], pa.string())


def spaced(text: str) -> str | None:
    """A text with one space between the words that ``WORD`` finds and none within them; None without words."""
    if SPACE in text or "  " in text or text[:1] == " " or text[-1:] == " ":
        return " ".join(WORD.findall(SPACE + text.replace(" ", SPACE)))
    return text or None


class Vocabularies(dict):
    """Vocabularies by model file. A Python worker keeps its own for later tasks, so they are never sent to one."""

    def __reduce__(self):
        return Vocabularies, ()


_vocabularies = Vocabularies()


class Reader:
    """Gives each Python worker the vocabulary of a model file, which was read once on the driver."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        with open(path, "rb") as file:
            model = file.read()
        self.model, self.digest = spark.sparkContext.broadcast(model), sha256(model).digest()

    def get(self) -> Vocabulary:
        if self.digest not in _vocabularies:
            _vocabularies.clear()
            _vocabularies[self.digest] = Vocabulary(self.model.value)
        return _vocabularies[self.digest]

    def encode(self, text: Column) -> Column:
        """Piece ids of a text; none for an empty text, NULL for NULL."""
        reader = self

        @F.arrow_udf(ArrayType(IntegerType()))
        def encoded(column: pa.Array) -> pa.Array:
            vocabulary = reader.get()
            found: list[bytes] = []
            texts, size = [], 0
            for text in column:
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > BATCH:
                    found += vocabulary.encode(texts)
                    texts, size = [], 0
            found += vocabulary.encode(texts)
            ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            flat = np.frombuffer(b"".join(found), np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), mask=column.is_null())

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The text that piece ids stand for; NULL for NULL."""
        reader = self

        @F.arrow_udf(StringType())
        def decoded(column: pa.Array) -> pa.Array:
            return reader.get().decode(column)

        return decoded(ids)
