"""Personal data in texts: exact patterns, and a linear-chain conditional random field beside them.

The patterns find e-mail addresses, IP addresses, card numbers and international phone numbers.  The
field labels tokens by their shapes and their neighbours' shapes, so it also finds such data in forms that
the patterns miss.  It is trained on a small labelled table by gradient ascent on the likelihood and
decoded by Viterbi over numpy batches of chains.  Every kind needs a digit, an ``@`` or an ``at`` in brackets, so
tokens out of reach of one are outside by definition and separate the chains.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.contact_examples import contact_examples
from kestrel.llm.tables import bounded_sample, text_rows

KINDS = ("email", "ip", "card", "phone")
#: Labelled texts that the field is trained on, at most.
TRAINING_ROWS = 2000
FEATURE_BITS = 13
#: Characters on either side of a digit or ``@`` that belong to its chain, up to the next white space.
REACH = 16
BATCH_CHAINS = 512
BATCH_TOKENS = 1 << 16
#: Tokens that a chain has in training; longer ones are cut there.
TRAINING_CHAIN = 64

_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_HERE = re.compile(_EMAIL)
_EMAIL_NEXT = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL)
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = r"(?:\(at\)|\[at\])"
_MARK = re.compile(r"[0-9@]+|" + _SPELLED)
_ADDRESS = re.compile(rf"[^\s@]+(?:@|\s?{_SPELLED}\s?)[^\s@]+\.[^\s@.]+")
_SPACE = re.compile(r"\s")
_PART = re.compile(r"\S+")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a found text can be of its kind at all."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "email":
        return _ADDRESS.fullmatch(text) is not None
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[re.Match]:
    # a run that starts in mid-word cannot match where the whole run does not, except right after a match
    at = 0
    while found := _EMAIL_HERE.match(text, at) or _EMAIL_NEXT.search(text, at):
        yield found
        at = found.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that the patterns find, by start and then by kind."""
    found: list[tuple[int, int, int]] = []
    searches: list[Iterable[re.Match]] = [
        _emails(text) if "@" in text else (), _IP.finditer(text), _CARD.finditer(text), _PHONE.finditer(text) if "+" in text else ()]
    for number, matches in enumerate(searches):
        found += [(m.start(), number, m.end()) for m in matches if valid(KINDS[number], m.group())]
    return [(KINDS[number], start, end) for start, number, end in sorted(found)]


def _chains(text: str) -> Iterator[list[re.Match]]:
    """Tokens around digits and ``@``, in whole words; neighbouring reaches join."""
    low = high = -1
    for mark in _MARK.finditer(text):
        if mark.end() + REACH <= high:
            continue
        start = max(0, mark.start() - REACH)
        while start > max(high, 0) and not text[start - 1].isspace():
            start -= 1
        if start > high:
            if high > 0:
                yield list(_TOKEN.finditer(text, low, high))
            low = start
        space = _SPACE.search(text, max(high, mark.end() + REACH))
        high = space.start() if space else len(text)
    if high > 0:
        yield list(_TOKEN.finditer(text, low, high))


@lru_cache(maxsize=1 << 16)
def _shape(token: str) -> str:
    if token.isdecimal():
        return f"d{min(len(token), 20)}"
    if token.isalpha():
        return ("A" if token.isupper() else "Aa" if token[0].isupper() else "a") + str(min(len(token), 4))
    return token


@lru_cache(maxsize=1 << 18)
def _feature(position: str, shape: str, joined: bool) -> int:
    return crc32(f"{position} {shape} {joined}".encode()) >> (32 - FEATURE_BITS)


def _token_features(tokens: list[re.Match]) -> np.ndarray:
    """Feature numbers of each token: its own shape and those of two tokens on either side, and whether they touch."""
    shapes = ["", "", *(_shape(t.group()) for t in tokens), "", ""]
    joined = [a.end() == b.start() for a, b in zip(tokens, tokens[1:])]
    before, after = [False, *joined], [*joined, False]
    return np.array([(_feature("own", shapes[i + 2], before[i]), _feature("last", shapes[i + 1], before[i]),
                      _feature("next", shapes[i + 3], after[i]), _feature("second last", shapes[i], before[i]),
                      _feature("second next", shapes[i + 4], after[i]),
                      _feature("pair", shapes[i + 1] + shapes[i + 2], before[i]),
                      _feature("next pair", shapes[i + 2] + shapes[i + 3], after[i]))
                     for i in range(len(tokens))], np.int64)


@dataclass
class TokenField:
    """Weights of features by label and of label pairs; label 0 is outside, then the kinds."""

    emission: np.ndarray
    transition: np.ndarray


def _padded(features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(f) for f in features])
    block = np.zeros((len(features), lengths.max(), features[0].shape[1]), np.int64)
    for row, values in zip(block, features):
        row[:len(values)] = values
    return block, np.arange(block.shape[1]) < lengths[:, None]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train_field(features: list[np.ndarray], labels: list[np.ndarray], steps: int = 120, rate: float = 0.1) -> TokenField:
    """Maximise the conditional likelihood of the label chains, by forward-backward sums and Adam steps."""
    size, count = 1 << FEATURE_BITS, len(KINDS) + 1
    values = [np.zeros((size, count)), np.zeros((count, count))]
    if not features:
        values[0][:, 0] = 1
        return TokenField(*values)
    block, real = _padded(features)
    truth = np.zeros(real.shape, np.int64)
    for row, known in zip(truth, labels):
        row[:len(known)] = known
    both = real[:, 1:]
    hits = np.eye(count)[truth] * real[..., None]
    pairs = np.einsum("bti,btj->ij", hits[:, :-1], hits[:, 1:])
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        emission, transition = values
        score = emission[block].sum(axis=2)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, score.shape[1]):
            moved = _log_sum(forward[:, t - 1, :, None] + transition, 1) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], moved, forward[:, t - 1])
        for t in range(score.shape[1] - 2, -1, -1):
            moved = _log_sum(transition + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], moved, 0)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        single = np.exp(forward + backward - total) * real[..., None]
        double = np.exp(forward[:, :-1, :, None] + transition + (score + backward)[:, 1:, None, :] - total[..., None])
        error = hits - single
        slope = np.stack([np.bincount(block.ravel(), np.repeat(error[..., k].ravel(), block.shape[2]), size)
                          for k in range(count)], axis=1)
        slopes = [slope - 0.05 * emission, pairs - (double * both[..., None, None]).sum(axis=(0, 1)) - 0.05 * transition]
        for i, change in enumerate(slopes):
            first[i] += 0.1 * (change - first[i])
            second[i] += 0.01 * (change ** 2 - second[i])
            values[i] = values[i] + rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    return TokenField(*values)


def decode(field: TokenField, features: list[np.ndarray]) -> list[np.ndarray]:
    """The most likely label chain of each input, by Viterbi over chains of similar length at once."""
    order = sorted(range(len(features)), key=lambda i: len(features[i]))
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(features)
    while order:
        # long chains go in smaller batches, since all are padded to the longest
        count = next((i for i in range(1, min(len(order), BATCH_CHAINS)) if (i + 1) * len(features[order[i]]) > BATCH_TOKENS),
                     min(len(order), BATCH_CHAINS))
        chosen, order = order[:count], order[count:]
        block, real = _padded([features[i] for i in chosen])
        score = field.emission[block].sum(axis=2)
        best, back = score[:, 0], np.zeros(score.shape, np.int64)
        for t in range(1, score.shape[1]):
            ways = best[:, :, None] + field.transition
            back[:, t] = np.where(real[:, t, None], ways.argmax(axis=1), np.arange(score.shape[2]))
            best = np.where(real[:, t, None], ways.max(axis=1) + score[:, t], best)
        path = np.zeros(real.shape, np.int64)
        path[:, -1] = best.argmax(axis=1)
        for t in range(score.shape[1] - 1, 0, -1):
            path[:, t - 1] = back[np.arange(len(chosen)), t, path[:, t]]
        for i, labels, width in zip(chosen, path, real.sum(axis=1)):
            found[i] = labels[:width]
    return found


def _labels(tokens: list[re.Match], spans: list[Span]) -> np.ndarray:
    labels, starts = np.zeros(len(tokens), np.int64), np.array([token.start() for token in tokens], np.int64)
    for kind, start, end in spans:
        low, high = np.searchsorted(starts, [start, end])
        labels[low:high] = 1 + KINDS.index(kind)
    return labels


#: The most digits of an item with white space inside, and the most parts between white space, by kind; others are one part.
_MOST_DIGITS = {"card": 19, "phone": 15}
_MOST_PARTS = {"email": 3, "ip": 1}


def _items(kind: str, text: str, start: int, end: int) -> list[Span]:
    """The items of one kind in a run: the run itself, or the parts between its gaps that cover most of it.

    Neighbours stand in one run, so a run that cannot be of its kind, or has a second ``@`` or ``+``, is split.
    In rows of short numbers some groups pass for a card by chance, so cards of several parts count only where they leave
    one part of the run over at most.
    """
    def whole(low: int, high: int) -> bool:
        return (kind != "phone" or text.find("+", low + 1, high) < 0) and valid(kind, text[low:high])

    if whole(start, end):
        return [(kind, start, end)]
    parts = [m.span() for m in _PART.finditer(text, start, end)]
    best: list[tuple[int, int]] = [(0, 0)] * (len(parts) + 1)  # characters covered from each part on, and the parts of its item
    digits = [sum(map(str.isdecimal, text[low:high])) for low, high in parts]
    for i in range(len(parts) - 1, -1, -1):
        best[i], length = (best[i + 1][0], 0), 0
        for j in range(i, min(len(parts), i + _MOST_PARTS.get(kind, len(parts)))):
            length += digits[j]
            if length > _MOST_DIGITS.get(kind, length) or not digits[j] and kind in _MOST_DIGITS:
                break
            covered = parts[j][1] - parts[i][0] + best[j + 1][0]
            if covered > best[i][0] and whole(parts[i][0], parts[j][1]):
                best[i] = covered, j + 1 - i
    found, i = [], 0
    while i < len(parts):
        if best[i][1]:
            found.append((i, i + best[i][1]))
        i += best[i][1] or 1
    covered = sum(b - a for a, b in found) >= len(parts) - 1
    return [(kind, parts[a][0], parts[b - 1][1]) for a, b in found if kind != "card" or covered or b - a == 1]


class _Taken:
    """Places that are known already."""

    def __init__(self, spans: list[Span]):
        ordered = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in ordered]
        self.reach = list(accumulate((end for _, end in ordered), max))

    def free(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return not before or self.reach[before - 1] <= span[1]


def _added(text: str, chains: list[list[re.Match]], labels: list[np.ndarray], known: list[Span]) -> list[Span]:
    """Items in runs of one label, if they touch no known span."""
    added, taken = [], _Taken(known)
    for tokens, found in zip(chains, labels):
        edges = np.flatnonzero(np.diff(found, prepend=0, append=0))
        for a, b in zip(edges, edges[1:]):
            if found[a]:
                items = _items(KINDS[found[a] - 1], text, tokens[a].start(), tokens[b - 1].end())
                added += [item for item in items if taken.free(item)]
    return added


def neighbour_spans(text: str, known: list[Span]) -> list[Span]:
    """Card and phone numbers that the patterns join with a neighbour and so drop; ``known`` are the pattern spans."""
    found: list[Span] = []
    for kind, pattern in (("phone", _PHONE), ("card", _CARD)):
        taken = _Taken(known + found)
        for match in pattern.finditer(text):
            if not valid(kind, match.group()):
                found += [item for item in _items(kind, text, *match.span())
                          if taken.free(item) and (kind == "card" or text[item[1]] == "+")]
    return found


def pattern_labels(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """A small labelled table (text, spans) from texts in which the patterns find something.

    Neighbours that the patterns take for one number are marked one by one.  At most ``rows`` texts, chosen by a hash
    of the identifier.  Each comes twice, the second time without the plus signs of its phone
    numbers, which the patterns would miss.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for text in batch.column(0).to_pylist():
                found = pattern_spans(text)
                found = sorted(found + neighbour_spans(text, found), key=lambda span: span[1])
                texts.append(text)
                spans.append(found)
                phones = [start for kind, start, _ in found if kind == "phone"]
                if phones:
                    phones.sort()
                    before = lambda at: bisect_left(phones, at)
                    texts.append("".join(text[low:high] for low, high in zip([0, *[p + 1 for p in phones]], [*phones, len(text)])))
                    spans.append([(kind, start - before(start), end - before(end)) for kind, start, end in found])
            yield pa.record_batch([pa.array(texts, pa.string()), pa.array(
                [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in spans], _SPANS)], names=["text", "spans"])

    marked = text_rows(docs, id_column, text_column).filter(F.col("text").rlike("[0-9@][^\n]{6}"))
    # identifiers are ranked without their texts, which may be long
    chosen = bounded_sample(marked.select(F.lit(0).alias("all"), "doc_id").filter("doc_id is not null").distinct(), "all", "doc_id", rows)
    return marked.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(run, f"text string, spans {_SPANS_DDL}")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_SPANS_DDL = "array<struct<kind:string,start:long,end:long>>"


def example_labels(spark: SparkSession, count: int = 1500, seed: int = 1) -> DataFrame:
    """A small labelled table (text, spans) of invented contacts in forms that the patterns miss."""
    return spark.createDataFrame(list(contact_examples(count, seed)), f"text string, spans {_SPANS_DDL}")


def fit_field(labelled: DataFrame) -> TokenField:
    """Train on a small table of ``text`` and ``spans`` (kind, start, end); null texts and spans teach nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = [], []
        for batch in batches:
            for text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                marks = [(s["kind"], s["start"], s["end"]) for s in spans or []]
                for tokens in _chains(text or ""):
                    shapes, known = _token_features(tokens), _labels(tokens, marks)
                    for low in range(0, len(tokens), TRAINING_CHAIN):
                        features.append(shapes[low:low + TRAINING_CHAIN])
                        labels.append(known[low:low + TRAINING_CHAIN])
        field = train_field(features, labels)
        yield pa.record_batch([pa.array([field.emission.tobytes()]), pa.array([field.transition.tobytes()])],
                              names=["emission", "transition"])

    row = labelled.select("text", "spans").repartition(1).mapInArrow(run, "emission binary, transition binary").first()
    if row is None:
        return train_field([], [])
    count = len(KINDS) + 1
    return TokenField(np.frombuffer(row.emission).reshape(-1, count), np.frombuffer(row.transition).reshape(count, count))


def find_personal_data(docs: DataFrame, field: TokenField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``found`` (pattern spans), ``split`` (numbers that the patterns join with a neighbour and so drop) and
    ``added`` (further spans of the field) of every row.

    Spans are structs of kind, start and end in code points.  Null counts as empty.  Identifiers are passed on, null
    and repeated ones too.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            known = [pattern_spans(text) if _MARK.search(text) else [] for text in texts]
            chains = [list(_chains(text)) for text in texts]
            flat = [tokens for own in chains for tokens in own]
            labels = iter(decode(field, [_token_features(tokens) for tokens in flat]))
            split = [neighbour_spans(text, spans) if _MARK.search(text) else [] for text, spans in zip(texts, known)]
            added = [_added(text, own, [next(labels) for _ in own], spans + more)
                     for text, own, spans, more in zip(texts, chains, known, split)]
            yield pa.record_batch([batch.column(0), *[pa.array(
                [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in column], _SPANS)
                for column in (known, split, added)]], names=["doc_id", "found", "split", "added"])

    return text_rows(docs, id_column, text_column).mapInArrow(run, f"doc_id long, found {_SPANS_DDL}, split {_SPANS_DDL}, added {_SPANS_DDL}")
