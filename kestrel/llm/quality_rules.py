"""Quality rules whose thresholds keep false rejections under a proven limit.

Each text gets simple measures.  An eighth of the good labelled texts and all bad ones say how far each rule is
worth tightening, which gives one sequence of steps: every step tightens one rule and keeps the ones before.  On the other good
texts of each stratum, the steps are tested in turn: would the rules so far reject more than their share of the
good texts?  A step passes if the exact binomial tail rules that out, and the first that fails ends the
sequence, so all steps of a stratum share one error level and the whole limit.  Of the steps
that passed, the one that tells bad from good best is used.  Strata with too few labels for any proof are judged by what all strata prove together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import TextSlice, hash_runs, hash_words, mix, split_words, text_slices

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rules() -> dict[str, tuple[Column, list[float]]]:
    """Name, value and cutoffs (strictest first) of each rule; it rejects texts whose value lies above the cutoff."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_share": (F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)), [i / 100 for i in range(1, 31)]),
        "long_words": (F.col("word_chars") / words, [i / 2 for i in range(10, 40)]),
        "short_words": (-F.col("word_chars") / words, [-i / 4 for i in range(20, 4, -1)]),
        "repeated_lines": (F.col("n_dup_lines") / words, [i / 200 for i in range(30)]),
        "repeated_words": (F.col("n_repeat_words") / words, [i / 100 for i in range(21)]),
    }


def _measures(part: TextSlice) -> list[np.ndarray]:
    words = split_words(part)
    count = len(part)
    total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[part.offsets])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    characters = ((part.data & 0xC0) != 0x80) & ~space[part.data]

    repeated = np.zeros(len(words.starts) + 1, np.int64)
    start = np.flatnonzero(words.whole(REPEAT_WINDOW))
    owner = words.owner()
    runs = hash_runs(hash_words(part.data, words), REPEAT_WINDOW)[start]
    _, place, number = np.unique(mix(runs + owner[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                 return_inverse=True, return_counts=True)
    found = start[number[place] > 1]
    np.add.at(repeated, found, 1)
    np.add.at(repeated, found + REPEAT_WINDOW, -1)
    covered = np.cumsum(repeated[:-1]) > 0

    lines = np.zeros(count, np.int64)
    for i in range(count):
        filled = [line for line in part.text(i).split(b"\n") if line and not line.isspace()]
        lines[i] = len(filled) - len(set(filled))
    return [np.diff(words.first), total(characters), total(symbol[part.data]), lines,
            np.bincount(owner[covered], minlength=count)]


def measure_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every column but the text, with the five measures; null counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``,
    lines with a word that equal an earlier one; ``n_repeat_words``, words in five-word windows found twice or
    more in the text.  Columns with these names are replaced.
    """
    others = [c for c in docs.columns if c not in (text_column, *MEASURES)]
    kept = docs.select(*others, F.col(text_column).alias("text"))
    schema = docs.select(*others, *[F.lit(0).cast("long").alias(m) for m in MEASURES]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measures(part) for part in text_slices(batch.column(len(others)))]
            columns = [np.concatenate([np.zeros(0, np.int64), *values]) for values in zip(*parts)] or [np.zeros(0, np.int64)] * 5
            yield pa.record_batch([*batch.columns[:-1], *[pa.array(c.astype(np.int64)) for c in columns]],
                                  names=[*others, *MEASURES])

    return kept.mapInArrow(run, schema)


def rejects_few(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` texts shows, with the given error, a true rate of at most ``limit``."""
    if not good:
        return False
    logs = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
            + k * math.log(limit) + (good - k) * math.log1p(-limit) for k in range(rejected + 1)]
    top = max(logs)
    return top + math.log(sum(math.exp(x - top) for x in logs)) <= math.log(error)


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _steps(labelled: DataFrame, limit: float) -> list[tuple[str, float]]:
    """Rules and cutoffs in the order of testing: the most telling rule first, each from loose to as strict as it is worth."""
    table = rules()
    tests = [(name, cutoff, value > cutoff) for name, (value, cutoffs) in table.items() for cutoff in cutoffs]
    counts = {row.good: row for row in labelled.groupBy("good").agg(
        F.count("*").alias("all"), *[F.count_if(test).alias(str(i)) for i, (_, _, test) in enumerate(tests)]).collect()}
    share = lambda good, i: counts[good][str(i)] / counts[good]["all"] if good in counts else 0.0
    best: dict[str, tuple[float, float]] = {}
    for i, (name, cutoff, _) in enumerate(tests):
        gain = share(False, i) - share(True, i)
        if share(True, i) <= limit and (name not in best or gain > best[name][0]):
            best[name] = gain, cutoff
    return [(name, cutoff) for name in sorted(best, key=lambda name: -best[name][0])
            for cutoff in reversed(table[name][1]) if cutoff >= best[name][1]]


def choose_cutoffs(labelled: DataFrame, stratum_column: str, label_column: str = "quality", limit: float = 0.02,
                   error: float = 0.05, id_column: str = "doc_id") -> dict[str | None, dict[str, float]]:
    """Cutoffs per stratum and rule that together reject at most ``limit`` of good texts, besides those the base rules reject.

    ``labelled`` holds identifiers, measures, a stratum and a label (1: good).  The statement holds for all strata with enough labels
    at once, with probability 1 - ``error``.  A null stratum has the name "".  The cutoffs under None are proven for the good texts of all
    strata together and serve those without labels.  Strata with too few labels for a proof of their own get them too, loosened
    until they reject at most ``limit`` of the stratum's own good labels; for these strata the limit is observed, not proven.
    """
    known = labelled.filter(F.col(label_column).isNotNull()).select(
        F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"), (F.col(label_column) == 1).alias("good"),
        (F.pmod(F.xxhash64(id_column), F.lit(8)) == 0).alias("guide"), _base_failed().alias("failed"), *MEASURES)
    steps = _steps(known.filter("not failed and (guide or not good)"), limit)
    values = {name: value for name, (value, _) in rules().items()}
    first = F.coalesce(*[F.when(~F.col("failed") & (values[name] > cutoff), i) for i, (name, cutoff) in enumerate(steps)],
                       F.lit(len(steps)))
    # texts by the first step that rejects them; the tested good ones, all good ones and the bad ones, under None for all strata
    tested, good, bad = (defaultdict(lambda: np.zeros(len(steps) + 1, np.int64)) for _ in range(3))
    for row in known.groupBy("stratum", "good", "guide", first.alias("step")).count().collect():
        for name in (row.stratum, None):
            for table in ([good] if row.guide else [good, tested]) if row.good else [bad]:
                table[name][row.step] += row["count"]

    level = error / max(1, len(good))
    proven = lambda name, rejected: rejects_few(int(rejected), int(tested[name].sum()), limit, level)
    chosen: dict[str | None, dict[str, float]] = {}
    for name in list(good):
        source = name if proven(name, 0) else None
        rejected = np.cumsum(tested[source])[:-1]
        passed = next((i for i, count in enumerate(rejected) if not proven(source, count)), len(steps))
        if source != name:
            passed = min(passed, int((np.cumsum(good[name])[:-1] <= limit * good[name].sum()).sum()))
        gain = np.cumsum(bad[source])[:passed] / max(1, bad[source].sum()) - rejected[:passed] / max(1, tested[source].sum())
        used = passed - int(np.append(gain[::-1], 0).argmax())
        chosen[name] = dict(steps[:used])
    return chosen


def judge(measured: DataFrame, cutoffs: dict[str | None, dict[str, float]], stratum_column: str) -> DataFrame:
    """Add ``base_failed`` (under ten words, or over a fifth of them repeated) and ``kept`` to measured texts.

    Strata that ``cutoffs`` does not name are judged by those under None, if there are any, and by the base rules.
    """
    stratum = F.coalesce(F.col(stratum_column).cast("string"), F.lit(""))
    named = [name for name in cutoffs if name is not None]
    rejected = F.lit(False)
    for name, found in cutoffs.items():
        own = ~stratum.isin(named) if name is None else stratum == name
        for rule, cutoff in found.items():
            rejected = rejected | (own & (rules()[rule][0] > cutoff))
    return measured.withColumn("base_failed", _base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
