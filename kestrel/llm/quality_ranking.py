"""Text quality learnt from preferences: which of two texts is better (Bradley-Terry).

Every text has a score, linear in simple features of its characters and repetitions, and the better text
of a pair wins with the probability that the difference of their scores gives.  The weights
maximise the likelihood of all pairs.  Newton's method finds them; each step is one sum over the pairs, so
their number is not bounded.  A quantile of the scores then parts good texts from bad ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.sums import blocks, total
from kestrel.llm.tables import stored
from kestrel.llm.text import TextSlice, hash_runs, hash_words, mix, split_words, text_slices

#: Kinds of characters: small letters (and all beyond ASCII), capitals, digits, spaces, line feeds, plain punctuation, symbols, controls.
KINDS = 8
_KIND = np.zeros(256, np.int64)
_KIND[:32] = _KIND[127] = 7
_KIND[33:127] = 6
_KIND[list(b".,;:'\"-()")] = 5
_KIND[10] = 4
_KIND[[9, 11, 12, 13, 32]] = 3
_KIND[48:58] = 2
_KIND[65:91] = 1
_KIND[97:123] = 0

#: Pull of the weights towards zero, in the features' own scales; keeps them finite where every pair is told right.
RIDGE = 1e-3
#: Score of a text at the cut between good and bad ones.
CUT_SCORE = 0.7


@dataclass
class QualityModel:
    weights: np.ndarray
    cut: float


def measure_slice(part: TextSlice) -> np.ndarray:
    """One row per text: how often each kind of character follows each other one, repetitions and lengths."""
    count, size = len(part), np.diff(part.offsets)
    row, kind = np.repeat(np.arange(count), size), _KIND[part.data]
    inner = np.ones(len(kind), bool)
    inner[part.offsets[:-1][size > 0]] = False
    pair = row * KINDS * KINDS + np.concatenate([[0], kind[:-1]])[:len(kind)] * KINDS + kind
    pairs = np.bincount(pair[inner], minlength=count * KINDS * KINDS).reshape(count, -1)

    words = split_words(part)
    owner, number = words.owner(), np.diff(words.first)
    named = hash_words(part.data, words)
    echo = np.flatnonzero((named[1:] == named[:-1]) & (owner[1:] == owner[:-1]))
    start = np.flatnonzero(words.whole(3))
    runs = mix(hash_runs(named, 3)[start] + owner[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    share = lambda found: np.sqrt(np.bincount(owner[found], minlength=count) / np.maximum(number, 1))
    return np.column_stack([np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1)), share(echo),
                            share(start[times[place] > 1]), np.log1p(number), np.log1p(size / np.maximum(number, 1))])


def measure_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, features) of every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = measure_slice(part).astype(np.float32)
                ends = np.arange(len(part) + 1, dtype=np.int32) * found.shape[1]
                yield pa.record_batch([batch.column(0).slice(part.first_row, len(part)),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], names=["doc_id", "features"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, "doc_id long, features array<float>")


def preference_pairs(labelled: DataFrame, rounds: int = 2) -> DataFrame:
    """(better, worse): feature vectors of good texts (``good`` true) beside bad ones.

    In each round, hashes deal both classes out to as many slots as the rarer one has texts, and those of a slot
    meet.  So the pairs grow with the texts, and a text meets about one of the rarer class a round.
    """
    sizes = labelled.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).first()
    slots = max(1, min(sizes.good, sizes.bad))
    dealt = labelled.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(rounds)))).withColumn(
        "slot", F.pmod(F.xxhash64("doc_id", "round"), F.lit(slots)))
    side = lambda good, name: dealt.filter(F.col("good") == good).select("round", "slot", F.col("features").alias(name))
    return side(True, "better").join(side(False, "worse"), ["round", "slot"]).select("better", "worse")


def fit_preferences(pairs: DataFrame, ridge: float = RIDGE, steps: int = 50) -> np.ndarray | None:
    """Weights that make the better texts of ``pairs`` (better, worse) win most likely; None without pairs."""
    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                better, worse = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
                yield pa.record_batch([pa.ListArray.from_arrays(batch.column(0).offsets, pa.array(better - worse))], names=["gap"])

    gaps = stored(pairs.mapInArrow(differences, "gap array<float>"), "preferences")
    sums = total(gaps, "gap", lambda gap: np.append(np.square(gap.astype(float)).sum(axis=0), len(gap)))
    if not len(sums):
        return None
    count, spread = sums[-1], np.sqrt(sums[:-1] / sums[-1])
    scale = np.where(spread > 0, spread, np.inf)

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, slope and curvature."""
        def part(gap: np.ndarray) -> np.ndarray:
            gap = gap / scale
            ahead = gap @ weights
            lost = 1 / (1 + np.exp(np.clip(ahead, -500, 500)))
            return np.concatenate([[np.logaddexp(0, -ahead).sum()], -lost @ gap, ((gap * (lost * (1 - lost))[:, None]).T @ gap).ravel()])
        found = total(gaps, "gap", part) / count
        size = len(weights)
        return (found[0] + ridge / 2 * weights @ weights, found[1:size + 1] + ridge * weights,
                found[size + 1:].reshape(size, size) + ridge * np.eye(size))

    weights = np.zeros(len(scale))
    loss, slope, curve = at(weights)
    step = np.linalg.solve(curve, slope)
    for _ in range(steps):
        if np.abs(step).max() < 1e-6:
            return weights / scale
        new = at(weights - step)
        if new[0] > loss:
            step = step / 2
            continue
        weights, (loss, slope, curve) = weights - step, new
        step = np.linalg.solve(curve, slope)
    raise RuntimeError(f"the weights did not settle in {steps} steps")


def _scored(measured: DataFrame, weights: np.ndarray) -> DataFrame:
    """``measured`` with the linear score of its features instead of them."""
    names = [c for c in measured.columns if c != "features"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0), *[rows @ weights for rows in blocks(batch.column(len(names)))]])
            yield pa.record_batch([*batch.columns[:-1], pa.array(found)], names=[*names, "score"])

    kept = measured.select(*names, "features")
    return kept.mapInArrow(run, T.StructType([*measured.select(*names).schema, T.StructField("score", T.DoubleType())]))


def fit_quality(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
                rejected_share: float | None = None) -> QualityModel:
    """Learn from all labelled texts of ``measure_quality``: every good one (label 1) is preferred to the bad ones (0) it meets.

    The cut lies at the quantile of the labelled scores that rejects ``rejected_share`` of them: by default,
    the share of bad labels.  Rows without an identifier or a 0/1 label teach nothing, nor do identifiers with both labels; repeated rows
    count once.  With one class only, or no labels, all texts score alike: as bad ones if there are only bad labels, else as good ones.
    """
    known = (labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label_column).cast("int").alias("label"))
             .filter("doc_id is not null and label in (0, 1)").groupBy("doc_id")
             .agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least = most"))
    labelled = stored(measured.join(known, "doc_id").groupBy("doc_id").agg(
        F.max("features").alias("features"), (F.max("most") == 1).alias("good")), "labelled")
    weights = fit_preferences(preference_pairs(labelled))
    if weights is None:
        only_bad = labelled.agg(F.bool_or("good")).first()[0] is False
        return QualityModel(np.zeros(1), 5.0 if only_bad else -5.0)
    scores = stored(_scored(labelled, weights), "scores")
    share = F.avg(1 - F.col("good").cast("int")).alias("share")
    share = scores.agg(share).first().share if rejected_share is None else rejected_share
    last = scores.agg(F.percentile_approx("score", share, 100000)).first()[0]
    following = scores.filter(F.col("score") > last).agg(F.min("score")).first()[0]
    return QualityModel(weights, last if following is None else (last + following) / 2)


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``score`` from 0 to 1 (good) instead of the features; a text at the model's cut scores ``CUT_SCORE``."""
    constant = len(model.weights) == 1
    names = [F.col(c) for c in measured.columns if c != "features"]
    raw = measured.select(*names, F.lit(0.0).alias("score")) if constant else _scored(measured, model.weights)
    ahead = F.col("score") - model.cut + math.log(CUT_SCORE / (1 - CUT_SCORE))
    return raw.withColumn("score", 1 / (1 + F.exp(-ahead)))
