"""Toxicity from a small convolutional text classifier.

Each word has a learned vector, found by a hash of the word, plus one for its first letters, so that
endings do not hide a stem. Filters over one, two and three neighbouring words respond to the text;
the largest response of each filter anywhere in the text feeds the output. The largest response does
not fade with length, so one insult in a long text counts as much as in a short one.

All labelled texts count. In every pass each part of them trains a copy of the network in numpy, and the
mean of the changes is taken over. A fifth of the texts only calibrates the thresholds.

Languages differ in how sure the scores are, so the threshold between clean and toxic is calibrated
for each. The language is read off the text's own function words, never off a label, and the score is
shifted so that the calibrated threshold of every language lies at ``THRESHOLD``.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.llm import hashing
from filingflow.session import shared_dir

BITS = 20
STEM = 4
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
EPOCHS = 4
RATE = 0.02
THRESHOLD = 0.3
#: A word needs a vector only if this many training texts have it; all others share one of zeros.
LEAST_TEXTS = 3
#: One text of so many calibrates the thresholds; the others train the network.
FOLDS = 5
#: Texts of one part that trains on its own, while there are no more than so many parts.
PART_TEXTS, PARTS = 4000, 256
#: Texts that a task holds at a time.
RUN_TEXTS = 500
#: Bytes that keep the two ids of a word.
WORD_BYTES = -(-2 * BITS // 8)
#: Changes are added up as whole numbers of this fraction, so that their order does not matter.
UNIT = 2.0**-30
#: Log odds are told apart to this fraction when a threshold is looked for.
STEPS = 1000
#: Frequent function words that tell one language from the others.
FUNCTION_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "it", "for", "was"),
    "de": ("der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "auf"),
    "fr": ("le", "les", "des", "et", "est", "une", "du", "dans", "pour", "au"),
    "es": ("el", "los", "las", "y", "que", "del", "con", "por", "para", "se"),
}


class Texts(NamedTuple):
    """Hashed ids of labelled texts, where each text's words start, and the labels."""

    ids: np.ndarray
    starts: np.ndarray
    labels: np.ndarray


def word_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two hashed ids per word (the word, its first letters) and where each row's words start."""
    words, stems, starts = hashing.word_hashes(column, hashing.ALPHANUMERIC, prefix=STEM)
    both = np.stack([words, ~stems]) >> np.uint64(64 - BITS)
    return both.astype(np.int32), starts


def language_of_words() -> dict[int, int]:
    """Hashed id of each function word, with the number of its language (from 1)."""
    return {
        int(i): k
        for k, words in enumerate(FUNCTION_WORDS.values(), 1)
        for i in word_ids(pa.array([" ".join(words)]))[0][0]
    }


@dataclass
class ToxicityModel:
    """The trained network, with the ids it has vectors for, and the shift of the log odds by language."""

    known: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    bias: float
    shifts: np.ndarray

    def __post_init__(self) -> None:
        self.speech = language_of_words()
        self.responses: list[np.ndarray] = []

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("responses", "rows", "languages")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"responses": []}

    def places(self) -> np.ndarray:
        """The place of each id's vector, -1 for ids without one."""
        places = np.full(1 << BITS, -1, np.int32)
        places[self.known] = np.arange(len(self.known))
        return places

    def prepare(self) -> None:
        """Per known id, what it adds to each filter at each of the filter's places."""
        self.rows = self.places() + 1
        self.languages = np.zeros(1 << BITS, np.int8)
        self.languages[list(self.speech)] = list(self.speech.values())
        table = np.vstack([np.zeros(DIMENSIONS, np.float32), self.vectors])
        self.responses = [np.ascontiguousarray(table @ f) for width in self.filters for f in width]

    def parameters(self) -> np.ndarray:
        """All that is learned, in rows as long as a word's vector."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.biases, self.output, [self.bias]])
        return np.vstack([self.vectors, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def take(self, parameters: np.ndarray) -> None:
        """Replace all that is learned by ``parameters``."""
        self.vectors, rest = parameters[: len(self.known)].astype(np.float32), parameters[len(self.known) :].ravel()
        sizes = [f.size for f in self.filters] + [len(self.biases), len(self.output), 1]
        *filters, biases, output, bias, _ = np.split(rest.astype(np.float32), np.cumsum(sizes))
        self.filters = [new.reshape(old.shape) for new, old in zip(filters, self.filters)]
        self.biases, self.output, self.bias, self.responses = biases, output, float(bias[0]), []

    def odds(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log odds of toxicity per text, before the shift by language."""
        if not self.responses:
            self.prepare()
        full = np.flatnonzero(np.diff(starts))
        pooled = np.zeros((len(starts) - 1, len(WIDTHS) * FILTERS), np.float32)
        if len(full):
            rows, at = self.rows[ids], 0
            for k, width in enumerate(WIDTHS):
                found = np.zeros((rows.shape[1], FILTERS), np.float32)
                for place in range(width):
                    own = self.responses[at]
                    at += 1
                    moved = rows[:, place:]
                    found[: moved.shape[1]] += own[moved[0]] + own[moved[1]]
                    if place:  # what stands after a text's last word is not its own
                        for back in range(1, place + 1):
                            ends = starts[1:][full] - back
                            ends = ends[(ends >= starts[:-1][full]) & (ends + place < rows.shape[1])]
                            found[ends] -= own[rows[0, ends + place]] + own[rows[1, ends + place]]
                pooled[full, k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(found, starts[:-1][full])
        return np.maximum(pooled + self.biases, 0) @ self.output + self.bias

    def language(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Number of the language most of a text's function words belong to, 0 without any."""
        if not self.responses:
            self.prepare()
        of, n = self.languages[ids[0]], len(starts) - 1
        at = np.flatnonzero(of)
        row = np.searchsorted(starts, at, "right") - 1
        size = len(FUNCTION_WORDS) + 1
        return np.bincount(row * size + of[at], minlength=n * size).reshape(n, size).argmax(1)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text; an empty or NULL text has no words to respond to."""
        ids, starts = word_ids(column)
        return 1 / (1 + np.exp(-(self.odds(ids, starts) + self.shifts[self.language(ids, starts)])))


def counted(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids that texts have, with the number of texts and of toxic texts that have each."""
    n = len(texts.labels)
    row = np.repeat(np.arange(n), np.diff(texts.starts))
    pairs = np.unique(np.concatenate([i.astype(np.int64) * n + row for i in texts.ids]))
    known, at, spread = np.unique(pairs // max(n, 1), return_inverse=True, return_counts=True)
    return known, spread, np.bincount(at, texts.labels[pairs % max(n, 1)], minlength=len(known)).astype(np.int64)


def untrained(known: np.ndarray, spread: np.ndarray, toxic: np.ndarray, share: float) -> ToxicityModel:
    """A network with vectors for the ids that enough texts have, each starting with how far it leans to toxic texts.

    Training follows only a text's largest responses, so from random vectors most insults would never
    be the largest and never be learned. ``share`` is that of toxic texts.
    """
    enough = spread >= LEAST_TEXTS
    known, spread, toxic, share = known[enough], spread[enough], toxic[enough], min(max(share, 0.01), 0.99)
    surplus = (toxic - spread * share) / np.sqrt(spread * share * (1 - share))
    lean = np.log1p(np.maximum(surplus, 0)).astype(np.float32)
    rng = np.random.default_rng(0)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    model = ToxicityModel(
        known, draw(len(known), DIMENSIONS), [draw(w, DIMENSIONS, FILTERS) for w in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, np.float32), np.abs(draw(len(WIDTHS) * FILTERS)),
        -2.0, np.zeros(len(FUNCTION_WORDS) + 1),
    )
    model.vectors[:, 0] = lean
    model.filters[0][0, 0, :] = 1.0
    model.biases[:FILTERS] = -np.quantile(lean, 0.99) if len(lean) else 0
    return model


def toxic_weight(clean: int, toxic: int) -> float:
    """How much more a toxic text counts in training, as there are fewer of them."""
    return max(1.0, (clean + 1) / (toxic + 1) / 2)


def learn(model: ToxicityModel, texts: Texts, epoch: int, weight: float) -> None:
    """One pass of stochastic gradient descent over ``texts``."""
    starts, labels, local = texts.starts, texts.labels, model.places()[texts.ids]
    table = np.vstack([model.vectors, np.zeros(DIMENSIONS, np.float32)])  # the last row is that of unknown words
    rate = RATE * (1 - epoch / EPOCHS)
    for i in np.random.default_rng(epoch).permutation(len(labels)):
        own = local[:, starts[i] : starts[i + 1]]
        if not own.shape[1]:
            continue
        words = table[own[0]] + table[own[1]]
        best, most = [], []
        for width, filters in zip(WIDTHS, model.filters):
            padded = np.vstack([words, np.zeros((width - 1, DIMENSIONS), np.float32)]) if width > 1 else words
            found = sum(padded[p : p + len(words)] @ filters[p] for p in range(width))
            best.append(found.argmax(0))
            most.append(found.max(0))
        pooled = np.concatenate(most) + model.biases
        active = np.maximum(pooled, 0)
        error = 1 / (1 + np.exp(-(active @ model.output + model.bias))) - labels[i]
        error *= rate * (weight if labels[i] else 1)
        back = error * model.output * (pooled > 0)
        model.output -= error * active
        model.bias -= error
        model.biases -= back
        for k, (width, filters) in enumerate(zip(WIDTHS, model.filters)):
            for f in np.flatnonzero(back[k * FILTERS : (k + 1) * FILTERS]):
                for p in range(min(width, len(words) - best[k][f])):
                    at, g = best[k][f] + p, back[k * FILTERS + f]
                    change = g * filters[p, :, f]
                    filters[p, :, f] -= g * words[at]
                    table[own[0, at]] -= change
                    table[own[1, at]] -= change
        table[-1] = 0
    model.vectors, model.responses = table[:-1], []


def steps(model: ToxicityModel, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Language and log odds of each text, the latter in whole steps."""
    odds = np.clip(model.odds(texts.ids, texts.starts), -100, 100)
    return model.language(texts.ids, texts.starts), np.rint(odds * STEPS).astype(np.int64)


def calibrated(language: np.ndarray, step: np.ndarray, label: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Per language, the shift that puts the threshold with the fewest errors at ``THRESHOLD``.

    There are ``n`` texts of each language, step and label given.
    """
    at = np.log(THRESHOLD / (1 - THRESHOLD))
    shifts = np.zeros(len(FUNCTION_WORDS) + 1)
    for k in range(len(shifts)):
        own = language == k
        if n[own & (label == 1)].sum() < 5 or not n[own & (label == 0)].sum():
            own = np.ones(len(n), bool)
        if len(set(label[own])) < 2:
            continue
        found, place = np.unique(step[own], return_inverse=True)
        clean, toxic = (np.bincount(place, n[own] * (label[own] == c)) for c in (0, 1))
        errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
        edges = np.concatenate([[found[0] - STEPS], (found[1:] + found[:-1]) / 2, [found[-1] + STEPS]]) / STEPS
        shifts[k] = at - edges[errors == errors.min()].mean()
    return shifts


def train(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train the network on texts in memory, then calibrate the threshold of each language."""
    tuning = np.arange(len(texts)) % FOLDS == 0
    chosen = lambda rows: Texts(*word_ids(texts.filter(pa.array(rows))), labels[rows])
    learned, held = chosen(~tuning), chosen(tuning)
    toxic = int(learned.labels.sum())
    model = untrained(*counted(learned), toxic / max(len(learned.labels), 1))
    for epoch in range(EPOCHS):
        learn(model, learned, epoch, toxic_weight(len(learned.labels) - toxic, toxic))
    model.shifts = calibrated(*steps(model, held), held.labels, np.ones(len(held.labels)))
    return model


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``RUN_TEXTS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, RUN_TEXTS):
            yield batch.slice(start, RUN_TEXTS)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by the hashed ids of their words."""
    for batch in runs(batches):
        ids, starts = word_ids(batch["text"])
        both = (ids[0] | ids[1].astype("<i8") << BITS).view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]
        own = pa.array([both[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["place"], batch["label"], own], ["place", "label", "ids"])


def unpacked(batch: pa.RecordBatch) -> Texts:
    own = batch["ids"].to_pylist()
    kept = np.frombuffer(b"".join(own), np.uint8).reshape(-1, WORD_BYTES)
    both = np.pad(kept, ((0, 0), (0, 8 - WORD_BYTES))).view("<i8").ravel()
    ids = np.stack([both & ((1 << BITS) - 1), both >> BITS]).astype(np.int32)
    return Texts(ids, np.cumsum([0, *(len(i) // WORD_BYTES for i in own)]), batch["label"].to_numpy())


def fit(documents: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Train on all labelled documents that ``usable`` (on ``doc_id``) allows.

    Spark's driver receives numbers by hashed id, parameter and step of the log odds, whose count is
    bounded, and no texts.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where(usable & F.col("label").isin(0, 1))
    sizes = dict(known.groupBy("label").count().collect())
    parts = min(max(sum(sizes.values()) // PART_TEXTS, 1), PARTS)
    texts = documents.select("doc_id", "text").where(usable & F.col("text").isNotNull()).repartition(parts, "doc_id")
    texts = texts.join(known.repartition(parts, "doc_id"), "doc_id")
    order = F.xxhash64("doc_id", F.lit(8))
    rows = (
        texts.select(order.alias("place"), "label", "text").mapInArrow(packed, "place long, label int, ids binary")
        .sortWithinPartitions("place", "label", "ids")
        .select("label", "ids", (F.pmod("place", F.lit(FOLDS)) == 0).alias("tuning")).checkpoint()
    )
    learned, held = rows.where("not tuning").drop("tuning"), rows.where("tuning").drop("tuning")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch in runs(batches):
            ids, *found = counted(unpacked(batch))
            total[:, ids] += found
        ids = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (ids, *total[:, ids])], ["id", "spread", "toxic"])

    counts = learned.mapInArrow(count, "id long, spread long, toxic long").groupBy("id").agg(F.sum("spread").alias("spread"), F.sum("toxic"))
    counts = counts.where(F.col("spread") >= LEAST_TEXTS).toArrow().sort_by("id")
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    model = untrained(*(c.to_numpy() for c in counts.columns), toxic / max(clean + toxic, 1))
    for epoch in range(EPOCHS):
        model.take(model.parameters() + mean_change(learned, model, epoch, toxic_weight(clean, toxic)))

    trained = spark.sparkContext.broadcast(model)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            found = steps(trained.value, unpacked(batch))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found), batch["label"]], ["language", "step", "label"])

    tallied = held.mapInArrow(place, "language long, step long, label int").groupBy("language", "step", "label").count().toArrow()
    model.shifts = calibrated(*(c.to_numpy() for c in tallied.columns))
    return model


def mean_change(rows: DataFrame, model: ToxicityModel, epoch: int, weight: float) -> np.ndarray:
    """How a pass over each partition changes the parameters, on average over the partitions that change them."""
    start = rows.sparkSession.sparkContext.broadcast(model)
    names = [f"c{i}" for i in range(DIMENSIONS)]

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = deepcopy(start.value)
        for batch in runs(batches):
            learn(own, unpacked(batch), epoch, weight)
        change = own.parameters() - start.value.parameters()
        at = np.flatnonzero(change.any(axis=1))
        change = np.rint(change[at] / UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (at, *change.T)], ["at", *names])

    found = rows.mapInArrow(changes, ", ".join(f"{c} long" for c in ["at", *names]))
    at, *means = (c.to_numpy() for c in found.groupBy("at").agg(*(F.sum(c) / F.count(c) for c in names)).toArrow().columns)
    change = np.zeros_like(model.parameters(), np.float64)
    change[at] = np.stack(means, axis=1) * UNIT
    return change


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic, from the text alone."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column))

    return score(text)
