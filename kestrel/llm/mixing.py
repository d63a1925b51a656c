"""Document rates that bring a corpus to target domain weights, with soft domain membership.

A softmax classifier, trained on a bounded labelled sample, gives each text a probability for every
domain, so a text's tokens count partly towards several.  Nonnegative rates are then fitted by
projected-gradient least squares: each pass over the corpus sums the tokens expected per domain at the
present rates, and the distance from the targets moves the rates.  A rate depends on the
probabilities alone, so it is replayed from the few distance vectors seen so far, and a
pass reads one row per distinct (rounded) probability vector.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import bounded_sample, stored
from kestrel.llm.text import LOWER_ASCII, TextSlice, hash_spans, split_words, text_slices

FEATURE_BITS = 12
#: Labelled rows of each domain that the classifier is trained on, at most.
TRAINING_ROWS = 400
#: Probabilities are rounded to this step.
ROUNDING = 0.02
TOLERANCE = 1e-4
MAX_PASSES = 60
MOMENTUM = 0.4
#: How far the fullest domain may grow by texts of others before the total stops following it, as where no domain can be told apart.
MOST_GROWTH = 1.25


@dataclass
class DomainModel:
    """Softmax weights per hashed word feature and domain."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray


@dataclass
class MixPlan:
    """What turns a text into its rate: the classifier and the gradient steps."""

    model: DomainModel
    pace: float = 1.0
    least_rate: float = 0.0
    steps: list[np.ndarray] = field(default_factory=list)


def _features(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature) of every word, its first three and its last three bytes, and the number of words."""
    words = split_words(part)
    data = LOWER_ASCII[part.data]
    spans = [(words.starts, words.ends), (words.starts, np.minimum(words.starts + 3, words.ends)),
             (np.maximum(words.ends - 3, words.starts), words.ends)]
    found = np.concatenate([hash_spans(data, a, b) >> np.uint64(64 - FEATURE_BITS) for a, b in spans]).astype(np.int64)
    return np.tile(words.owner(), 3), found, np.diff(words.first)


def _softmax(score: np.ndarray) -> np.ndarray:
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def domain_posteriors(model: DomainModel, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Rounded domain probabilities and words of each text; an empty text has the classifier's constant part."""
    row, feature, words = _features(part)
    total = np.stack([np.bincount(row, weights[feature], len(part)) for weights in model.weights.T], axis=1)
    posterior = _softmax(total / np.maximum(3 * words, 1)[:, None] + model.bias)
    return np.round(posterior / ROUNDING) * ROUNDING, words


def _train(domains: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs, labels = [], []
        for batch in batches:
            for part in text_slices(batch.column(0)):
                row, feature, words = _features(part)
                size = len(part) << FEATURE_BITS
                counts = np.bincount((row << FEATURE_BITS) + feature, minlength=size).reshape(len(part), -1)
                inputs.append((counts / np.maximum(3 * words, 1)[:, None]).astype(np.float32))
            labels += batch.column(1).to_pylist()
        if not labels:
            return
        x, y = np.concatenate(inputs), np.eye(len(domains), dtype=np.float32)[[domains.index(label) for label in labels]]
        weights, bias = np.zeros((x.shape[1], len(domains)), np.float32), np.zeros(len(domains), np.float32)
        pace = 1 / max(float(np.square(x).sum(axis=1).mean()), 1e-9)
        speed = np.zeros_like(weights)
        for _ in range(300):
            error = (_softmax(x @ weights + bias) - y) / len(y)
            speed = 0.9 * speed - pace * (x.T @ error + 1e-6 * weights)
            weights += speed
            bias -= 0.5 * error.sum(axis=0)
        yield pa.record_batch([pa.array([weights.tobytes()]), pa.array([bias.tobytes()])], names=["weights", "bias"])

    return run


def fit_domains(docs: DataFrame, domain_column: str, domains: list[str], id_column: str = "doc_id",
                text_column: str = "text", rows_per_domain: int = TRAINING_ROWS) -> DomainModel:
    """Train on at most ``rows_per_domain`` texts of each of ``domains``, chosen by a hash of the identifier.

    Rows of other domains or without text teach nothing; without any row all domains are equally likely.
    """
    labelled = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                           F.col(domain_column).cast("string").alias("domain")) \
        .filter(F.col("domain").isin(domains) & (F.length("text") > 0))
    sample = bounded_sample(labelled, "domain", "doc_id", rows_per_domain)
    row = sample.select("text", "domain").repartition(1).mapInArrow(_train(domains), "weights binary, bias binary").first()
    if row is None:
        return DomainModel(domains, np.zeros((1 << FEATURE_BITS, len(domains)), np.float32), np.zeros(len(domains)))
    return DomainModel(domains, np.frombuffer(row.weights, np.float32).reshape(-1, len(domains)),
                       np.frombuffer(row.bias, np.float32))


def _rates(plan: MixPlan, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rates after all steps, and the point ahead of them where the next distance is measured."""
    rate = ahead = np.ones(len(posteriors))
    for distance in plan.steps:
        moved = np.maximum(plan.least_rate, ahead - plan.pace * (posteriors @ distance))
        ahead = moved + MOMENTUM * (moved - rate)
        rate = moved
    return rate, ahead


def fit_rates(docs: DataFrame, model: DomainModel, targets: dict[str, float], text_column: str = "text",
              least_rate: float = 0.0) -> MixPlan:
    """Fit rates whose expected tokens per domain are in proportion to ``targets``.

    The total is such that the domain with most tokens for its target keeps its texts as they are, so the mix repeats
    texts of the others rather than losing any.  Domains with a target of 0 set no such limit.  Rates are at least
    ``least_rate``; with 1, no text is lost.  Without tokens every rate is 1.  Warns if the rates have not settled after
    ``MAX_PASSES`` passes.
    """
    count = len(model.domains)
    names = [f"p{i}" for i in range(count)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                posteriors, words = domain_posteriors(model, part)
                yield pa.record_batch([*map(pa.array, posteriors.T), pa.array(words)], names=[*names, "tokens"])

    table = stored(docs.select(F.col(text_column).alias("text"))
                   .mapInArrow(cells, ", ".join(f"{n} double" for n in names) + ", tokens long")
                   .groupBy(*names).agg(F.sum("tokens").alias("tokens")).coalesce(8), "mix")
    plan = MixPlan(model, least_rate=least_rate)

    def expected() -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                posteriors, tokens = np.stack(columns[:-1], axis=1), columns[-1]
                _, ahead = _rates(plan, posteriors)
                yield pa.record_batch([pa.array([x]) for x in (tokens * ahead) @ posteriors], names=names)

        row = table.mapInArrow(sums, ", ".join(f"{n} double" for n in names)).agg(*[F.sum(n) for n in names]).first()
        return np.array([x or 0.0 for x in row])

    weights = np.array([targets.get(domain, 0.0) for domain in model.domains])
    weights = weights / weights.sum()
    held = expected()
    total = held.sum()
    if not total:
        return plan
    plan.pace = total / held.max()
    fullest = int(np.argmax(np.divide(held, weights, out=np.zeros(count), where=weights > 0)))
    limit = MOST_GROWTH * held[fullest]
    for _ in range(MAX_PASSES):
        # repeated texts of other domains add some tokens to the fullest one, and the total follows it
        distance = (held - weights * min(held[fullest], limit) / weights[fullest]) / total
        if min(np.abs(distance - known).max() for known in (0, *plan.steps[-1:])) < TOLERANCE:
            return plan
        plan.steps.append(distance)
        held = expected()
    warnings.warn(f"rates still move after {MAX_PASSES} passes; domains lie up to {np.abs(distance).max():.2%} of all tokens off", stacklevel=2)
    return plan


def with_rates(docs: DataFrame, plan: MixPlan, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (words), ``rate``, and ``copies``, the whole number of times to use the row.

    The fraction of a rate is decided by a hash of the identifier, so copies average to the rates.  Null counts as an
    empty text.  Columns with these three names are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c not in ("n_tokens", "rate", "copies")])
    schema = kept.withColumn("n_tokens", F.lit(0).cast("long")).withColumn("rate", F.lit(0.0)).schema
    at = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rates = [np.zeros(0, np.int64)], [np.zeros(0)]
            for part in text_slices(batch.column(at)):
                posteriors, count = domain_posteriors(plan.model, part)
                words.append(count)
                rates.append(_rates(plan, posteriors)[0])
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(words)), pa.array(np.concatenate(rates))],
                                  names=[*batch.schema.names, "n_tokens", "rate"])

    share = F.pmod(F.xxhash64(F.coalesce(F.col(id_column).cast("long"), F.lit(0).cast("long"))), F.lit(1 << 20)) / (1 << 20)
    return kept.mapInArrow(run, schema).withColumn("copies", F.floor(F.col("rate") + share))
