"""Word hashes of whole Arrow text columns, computed with numpy over the UTF-8 bytes.

A word's hash is a polynomial over its bytes, read off one running sum per run of rows, so no Python
string is made per word. Rows are taken in runs of about ``RUN_BYTES``; a longer text is cut between
words, so the scratch memory does not grow with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Powers(dict):
    """Tables of powers by their base; each Python worker fills its own, so they are never sent to one."""

    def __reduce__(self):
        return Powers, ()


_powers = Powers()


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; the table is kept and grows when needed."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, RUN_BYTES + 4096), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors)
    return table[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with their bits well spread (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def letters(separators: bytes, lower: bool) -> np.ndarray:
    """Byte table: 0 for separators, else the byte, with A-Z lower-cased on request; U+0000 becomes 255, which UTF-8 never has."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words between white space, A-Z lower-cased.
SPACED = letters(b" \t\n\v\f\r", lower=True)
#: Words of letters, digits and everything beyond ASCII, A-Z lower-cased.
ALPHANUMERIC = letters(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset where each row starts; NULL reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), starts


def runs(column: pa.Array, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, mapped bytes, row starts within them); a long row gives several runs of one row."""
    data, starts = utf8(column)
    row, n = 0, len(starts) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + RUN_BYTES, "right")) - 1)
        at, stop = int(starts[row]), int(starts[end])
        if stop - at <= RUN_BYTES:
            yield row, table[data[at:stop]], starts[row : end + 1] - at
        while stop - at > RUN_BYTES:
            cut = at + RUN_BYTES
            while cut < stop and table[data[cut]]:
                cut += 1
            yield row, table[data[at:cut]], np.array([0, cut - at])
            at = cut
            if stop - at <= RUN_BYTES:
                yield row, table[data[at:stop]], np.array([0, stop - at])
        row = end


def word_hashes(column: pa.Array, table: np.ndarray, prefix: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word in reading order, hash of its first ``prefix`` bytes, and where each row's words start."""
    words, heads, counts = [], [], np.zeros(len(column) + 1, np.int64)
    for row, text, starts in runs(column, table):
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = text != 0
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(text))]
        first[edges] = text[edges] != 0
        last[edges - 1] = text[edges - 1] != 0
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * powers(BASE, len(text)), out=sums[1:])
        shift = powers(INVERSE, len(text) + 1)[begin]
        words.append(mixed((sums[end] - sums[begin]) * shift))
        if prefix:
            heads.append(mixed((sums[np.minimum(end, begin + prefix)] - sums[begin]) * shift))
        counts[row + 1 : row + len(starts)] += np.diff(np.searchsorted(begin, starts))
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return join(words), join(heads), np.cumsum(counts)
