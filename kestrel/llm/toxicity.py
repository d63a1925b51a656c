"""Toxicity scores from averaged subword embeddings and a linear softmax, trained jointly.

A text is the bag of its character n-grams (5, 7 and 8 bytes, word edges included, lower case).  Its
vector is the mean of their embeddings and a linear softmax turns it into two class
probabilities.  Unseen or misspelt words share most n-grams with known ones, hence their vectors.
Embeddings and softmax are learned together on a bounded labelled sample.  Scoring needs
only the difference of the two class scores of each n-gram, one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import bounded_sample, text_rows
from kestrel.llm.text import TextSlice, text_slices

BUCKET_BITS = 18
LENGTHS = (5, 7, 8)
#: Labelled rows of each class that a model is trained on, at most.
TRAINING_ROWS = 3000
#: N-grams of fewer training texts have no vector: they would only tell those texts apart.
COMMON_TEXTS = 10
#: Pull of every embedding towards zero.
DECAY = 3e-3
#: Mean vectors of long texts are short; this brings them to the softmax's range.
SCALE = 10.0
#: Evidence (log odds) that a text must show beyond even odds to score 0.5, so that few harmless texts do.
CAUTION = 0.5

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[48:58] = np.arange(48, 58)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


@dataclass
class ToxicityModel:
    """The class-score difference of every n-gram bucket, and its constant part."""

    bucket_scores: np.ndarray
    bias: float


def subwords(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every n-gram of a slice, ordered by text.

    Everything but letters and digits separates words, and an n-gram has separators only at its ends.
    """
    # a separator around each text keeps its n-grams apart from the next text's
    count = len(part)
    row = np.repeat(np.arange(count), np.diff(part.offsets) + 2)
    data = np.full(len(part.data) + 2 * count, 32, np.uint8)
    data[np.arange(len(part.data)) + 2 * np.repeat(np.arange(count), np.diff(part.offsets)) + 1] = _LETTERS[part.data]
    inner = data != 32
    padded = np.concatenate([data, np.full(max(LENGTHS), 32, np.uint8)]).astype(np.uint64)
    inside = np.concatenate([inner, np.zeros(max(LENGTHS), bool)])
    size = len(data)
    value, letters = padded[:size].copy(), np.ones(size, bool)
    rows, buckets = [], []
    for length in range(2, max(LENGTHS) + 1):
        value |= padded[length - 1:length - 1 + size] << np.uint64(8 * (length - 1))
        if length > 2:
            letters = letters & inside[length - 2:length - 2 + size]
        if length in LENGTHS:
            at = np.flatnonzero(letters)
            rows.append(row[at])
            buckets.append(((value[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


def train(texts: list[str], labels: np.ndarray, dimensions: int = 4, epochs: int = 6, batch: int = 64,
          rate: float = 0.02, seed: int = 1) -> ToxicityModel:
    """Fit embeddings and softmax by Adam on the cross-entropy; classes weigh the same."""
    draw = np.random.default_rng(seed)
    buckets = 1 << BUCKET_BITS
    seen = np.zeros(buckets, np.int32)
    for low in range(0, len(texts), batch):
        (part,) = text_slices(pa.array(texts[low:low + batch], pa.string()), limit=1 << 62)
        row, bucket = subwords(part)
        seen += np.bincount(np.unique(row * buckets + bucket) % buckets, minlength=buckets).astype(np.int32)
    common = seen >= COMMON_TEXTS
    values = {"embedding": (draw.normal(0, 0.01, (dimensions, buckets)) * common).astype(np.float32),
              "softmax": draw.normal(0, 1, (dimensions, 2)).astype(np.float32), "bias": np.zeros(2, np.float32)}
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in values.items()}
    labels = np.asarray(labels, np.int64)
    weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    step = 0
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for low in range(0, len(order), batch):
            chosen = order[low:low + batch]
            (part,) = text_slices(pa.array([texts[i] for i in chosen], pa.string()), limit=1 << 62)
            row, bucket = subwords(part)
            share = (1 / np.maximum(np.bincount(row, minlength=len(chosen)), 1)).astype(np.float32)
            used, place = np.unique(bucket, return_inverse=True)
            held = values["embedding"][:, used]
            mean = np.stack([np.bincount(row, d[place], len(chosen)) for d in held]) * share
            score = mean.T @ values["softmax"] * SCALE + values["bias"]
            score = np.exp(score - score.max(axis=1, keepdims=True))
            error = score / score.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error *= weight[labels[chosen]][:, None] / len(chosen)
            back = (error @ values["softmax"].T * SCALE * share[:, None]).T
            change = np.zeros_like(values["embedding"])
            change[:, used] = [np.bincount(place, d[row], len(used)) for d in back] * common[used] + DECAY * held
            step += 1
            pace = rate * (1 - epoch / epochs)
            for name, slope in (("embedding", change), ("softmax", mean @ error * SCALE), ("bias", error.sum(axis=0))):
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                values[name] -= pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    contrast = values["softmax"][:, 1] - values["softmax"][:, 0]
    return ToxicityModel((contrast @ values["embedding"] * SCALE).astype(np.float32), float(values["bias"][1] - values["bias"][0]) - CAUTION)


def score_slice(model: ToxicityModel, part: TextSlice) -> np.ndarray:
    row, bucket = subwords(part)
    total = np.bincount(row, model.bucket_scores[bucket], len(part))
    mean = total / np.maximum(np.bincount(row, minlength=len(part)), 1)
    return 1 / (1 + np.exp(-np.clip(mean + model.bias, -30, 30)))


def _constant(label: int) -> ToxicityModel:
    return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 4.0 if label else -4.0)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = [(text or "", label) for batch in batches for text, label in zip(*(c.to_pylist() for c in batch.columns))]
    table.sort(key=lambda row: (row[1], row[0]))
    if len({label for _, label in table}) == 2:
        model = train([text for text, _ in table], np.array([label for _, label in table]))
    else:
        model = _constant(table[0][1] if table else 0)
    yield pa.record_batch([pa.array([model.bucket_scores.tobytes()]), pa.array([model.bias])], names=["scores", "bias"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", rows_per_class: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on at most ``rows_per_class`` labelled texts of either class, chosen by a hash of the identifier.

    Rows without an identifier or a 0/1 label teach nothing.  With one class only, or no row,
    every text gets that class (none: not toxic).  The sample is trained on in one task.
    """
    known = (labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("label"))
              .filter("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"]))
    sample = bounded_sample(known, "label", "doc_id", rows_per_class)
    texts = text_rows(docs, id_column, text_column).join(F.broadcast(sample), "doc_id").select("text", "label")
    row = texts.repartition(1).mapInArrow(_fit, "scores binary, bias double").first()
    return ToxicityModel(np.frombuffer(row.scores, np.float32), row.bias) if row else _constant(0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with its columns and ``score``, from 0 (harmless) to 1; null scores as an empty text.

    A column called ``score`` is replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c != "score"])
    schema = kept.withColumn("score", F.lit(0.0)).schema
    at = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_slice(model, part) for part in text_slices(batch.column(at))]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                  names=[*batch.schema.names, "score"])

    return kept.mapInArrow(run, schema)
