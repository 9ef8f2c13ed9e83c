"""Text quality from supervised subword embeddings.

Every word and every run of four bytes is hashed to a learned vector. A document is the average of its
vectors, and a softmax over it gives the probability of good quality. The vectors are trained by numpy
stochastic gradient descent on a bounded sample of labelled texts. For scoring, each vector is reduced
to what it adds to the difference of the two classes, so one table of numbers goes to the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.llm import hashing, samples

BITS = 17
DIMENSIONS = 8
EPOCHS = 5
RATE = 0.5
#: Bound of the training sample: labelled documents, and characters of each.
TRAINING_ROWS, TRAINING_LENGTH = 6000, 30_000
#: White space ends a word; case and signs are kept, as they tell junk from prose.
WORDS = hashing.letters(b"\x00 \t\n\v\f\r", lower=False)
EVERYTHING = np.arange(256, dtype=np.uint8)


def grams(text: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes that start at each place of ``text``."""
    if len(text) < 4:
        return np.zeros(0, np.uint32)
    four = text[:-3].astype(np.uint32)
    for k in (1, 2, 3):
        four |= text[k : len(text) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    four *= np.uint32(0x9E3779B1)
    return four >> np.uint32(32 - BITS)


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, in the half of the table after the byte runs, and where each row's words start.

    A word that repeats the one before it counts as one shared word, so that repetition has a vector.
    """
    words, _, starts = hashing.word_hashes(column, WORDS)
    buckets = (words >> np.uint64(64 - BITS)).astype(np.uint32) + np.uint32(1 << BITS)
    buckets[1:][words[1:] == words[:-1]] = 1 << BITS
    return buckets, starts


def between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each start to its end."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[np.maximum(ends, starts)] - sums[starts]


@dataclass
class QualityModel:
    """What each bucket adds to the log odds of good quality, and the log odds of a text without words."""

    gains: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of good quality of each text; an empty or NULL text gets that of the classes alone."""
        buckets, starts = word_buckets(column)
        total = between(self.gains[buckets], starts[:-1], starts[1:])
        n = np.diff(starts).astype(np.float64)
        for row, text, edges in hashing.runs(column, EVERYTHING):
            ends = np.maximum(edges[1:] - 3, edges[:-1])
            total[row : row + len(ends)] += between(self.gains[grams(text)], edges[:-1], ends)
            n[row : row + len(ends)] += ends - edges[:-1]
        return 1 / (1 + np.exp(-(total / np.maximum(n, 1) + self.bias)))


def train(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit the vectors by stochastic gradient descent, one document at a time."""
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(2 << BITS, np.float32), float(np.log(share / (1 - share))))
    buckets, starts = word_buckets(texts)
    data, edges = hashing.utf8(texts)
    found = []
    for i in range(len(texts)):
        own = np.concatenate([buckets[starts[i] : starts[i + 1]], grams(data[edges[i] : edges[i + 1]])])
        ids, counts = np.unique(own, return_counts=True)
        found.append((ids, (counts / max(len(own), 1)).astype(np.float32)))
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (2 << BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(found), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(found)):
            ids, shares = found[i]
            rate, step = RATE * (1 - step / steps), step + 1
            mean = shares @ vectors[ids]
            odds = mean @ output + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            vectors[ids] -= np.outer(rate * np.sqrt(shares), back)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit(documents: DataFrame, labels: DataFrame, usable: Column) -> QualityModel:
    """Train on a bounded sample of the labelled documents that ``usable`` (on ``doc_id``) allows."""
    sample = samples.labelled_texts(documents, labels, "quality", usable, TRAINING_ROWS, TRAINING_LENGTH)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is of good quality, from the text alone."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column))

    return score(text)
