"""Join of texts whose word-shingle sets reach a Jaccard similarity, by PartEnum signatures.

Two sets of similarity s or more differ in at most a bounded number of shingles.  The
shingle domain is hashed into partitions of two halves, more than half as many partitions as that
bound.  So a similar pair has a partition with at most one difference, and one of its halves is
equal in both: each half is a signature.  The number of partitions depends on a band of set sizes,
and a set whose partners may fall into the next band signs there too.

Halves with few shingles say little.  If a set has more halves of at least t shingles than it may have
differences, one of those must match, so it signs only these, for the largest such t.

Shingles of widespread passages would tie unrelated texts together.  Leaving a fixed part of the domain
out never adds differences, so sets sign without the shingles that very many texts have;
only sets that have too little left sign in full as well.

Nearly all signatures and shingles occur once, and all must be compared with all others.  So they travel packed: sorted, in
one row for each group of equal leading bits.

Sets that share signatures form candidate families.  The sets of a family are compared exactly,
in blocks of bounded size, and the links found are closed into components.  Texts with equal
sets are one class throughout, so copies cost nothing beyond their first row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.tables import likely_rows, stored, text_rows
from kestrel.llm.text import (LOWER_ASCII, TextSlice, hash_runs, hash_words, mix, split_words,
                              text_slices)

STRONG = 2
BAND_RATIO = 2.0
#: Shingles of at least FREQUENT texts are frequent, the first MOST_FREQUENT of them.
FREQUENT = 128
MOST_FREQUENT = 200_000
#: They are counted by their upper COUNT_BITS, in groups of equal upper COUNT_GROUP_BITS.
COUNT_BITS = 28
COUNT_GROUP_BITS = 10
FLUSH_SHINGLES = 1 << 22
FREQUENT_BITS = 22
FLUSH_SIGNATURES = 1 << 20
#: Signatures meet in groups of equal upper SIGNATURE_GROUP_BITS, where the next SIGNATURE_BYTES tell them apart.
SIGNATURE_GROUP_BITS = 12
SIGNATURE_BYTES = 5
#: A block of sets to compare holds about so many shingles and sets at most; two blocks meet in a task.
BLOCK_SHINGLES = 1 << 16
BLOCK_SETS = 1 << 11
#: Shingles of more sets than this are compared by a matrix product, others pair by pair.
WIDESPREAD = 48

_LONGS = pa.list_(pa.int64())
_ROWS = pa.schema([("part", pa.int32()), ("signatures", pa.binary()), ("set_keys", _LONGS), ("others", _LONGS), ("numbers", _LONGS)])


def shingle_sets(part: TextSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a slice, as (text, hash), ordered by both.

    A text of fewer than ``size`` words has its whole word sequence as its only shingle.
    """
    data = LOWER_ASCII[part.data]
    words = split_words(part)
    hashes = hash_words(data, words)
    owner, whole = words.owner(), words.whole(size)
    shingles, rows = hash_runs(hashes, size)[whole], owner[whole]
    counts = np.diff(words.first)
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        runs = hash_runs(hashes, length)[words.first[short]] if len(short) else np.zeros(0, np.uint64)
        shingles = np.concatenate([shingles, mix(runs + np.uint64(length))])
        rows = np.concatenate([rows, short])
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], shingles[new]


def _sums(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """An order-free hash of the values that fall on each index (32-bit halves add up exactly)."""
    low = np.bincount(index, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), size).astype(np.uint64)
    high = np.bincount(index, (values >> np.uint64(32)).astype(np.float64), size).astype(np.uint64)
    return low + (high << np.uint64(32))


def differences(size, percent: int):
    """The most shingles in which a set of ``size`` differs from a set that it is linked to."""
    return size * (100 - percent) // percent


def _bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower size limits of the bands, and the number of halves in each."""
    edges = np.unique(np.ceil(2 * BAND_RATIO ** np.arange(64)).clip(max=2**40)).astype(np.int64)
    upper = np.append(edges[1:] - 1, 2**41)
    return edges, differences(upper, percent) * 4 // 3 + 1


def _halves(rows: np.ndarray, shingles: np.ndarray, cells: np.ndarray, allowed: np.ndarray, name: np.ndarray):
    """Owner, signature and size of every half, and for each set the size from which its halves suffice."""
    first = np.cumsum(cells) - cells
    used = cells[rows] > 0
    row, value = rows[used], mix(shingles[used])
    cell = first[row] + ((value >> np.uint64(33)) % cells[row].astype(np.uint64)).astype(np.int64)
    total = int(cells.sum())
    number = np.bincount(cell, minlength=total)
    owner = np.repeat(np.arange(len(cells)), cells)
    signature = mix(_sums(cell, mix(value), total) + mix((np.arange(total) - first[owner] + (name[owner] << 32)).astype(np.uint64)))
    largest = 8
    sizes = np.bincount(owner * (largest + 1) + np.minimum(number, largest), minlength=len(cells) * (largest + 1))
    at_least = sizes.reshape(-1, largest + 1)[:, ::-1].cumsum(axis=1)[:, ::-1]
    enough = (at_least > allowed[:, None]).sum(axis=1) - 1
    return owner, signature, number, enough


def signatures(rows: np.ndarray, shingles: np.ndarray, count: int, percent: int,
               frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature) of each of ``count`` sets; linked unequal sets share at least one.

    ``frequent`` marks the upper ``FREQUENT_BITS`` bits of shingles to leave out where enough others remain.
    """
    sizes = np.bincount(rows, minlength=count)
    allowed = differences(sizes, percent)
    edges, halves = _bands(percent)
    own = np.searchsorted(edges, sizes, "right") - 1
    highest = np.searchsorted(edges, sizes * 100 // percent, "right") - 1
    rare = np.ones(len(rows), bool) if frequent is None else ~frequent[(shingles >> np.uint64(64 - FREQUENT_BITS)).astype(np.int64)]
    out_rows, out = [], []
    for step in range(int((highest - own).max(initial=0)) + 1):
        band = own + step
        cells = np.where((allowed > 0) & (band <= highest), halves[band.clip(0)], 0)
        owner, signature, number, enough = _halves(rows[rare], shingles[rare], cells, allowed, 2 * band)
        kept = number >= np.maximum(enough, STRONG)[owner]
        out_rows.append(owner[kept])
        out.append(signature[kept])
        cells = np.where(enough < STRONG, cells, 0)
        owner, signature, number, enough = _halves(rows, shingles, cells, allowed, 2 * band + 1)
        kept = number >= enough[owner]
        out_rows.append(owner[kept])
        out.append(signature[kept])
    return np.concatenate(out_rows), np.concatenate(out)


def _one_row(set_keys: np.ndarray, others: pa.Array, numbers: pa.Array) -> pa.RecordBatch:
    """Rows of (set_key, other, n_shingles) that need not meet any others, packed into one of any group."""
    # any number spreads these rows over the groups; copies of one text differ by identifier
    spread = mix(np.array([set_keys.sum() + others.fill_null(0).to_numpy().view(np.uint64).sum()]))
    part = int(spread[0] >> np.uint64(64 - SIGNATURE_GROUP_BITS))
    lists = [pa.ListArray.from_arrays(pa.array([0, len(set_keys)], pa.int32()), values)
             for values in (pa.array(set_keys.view(np.int64)), others, numbers)]
    return pa.record_batch([pa.array([part], pa.int32()), pa.nulls(1, pa.binary()), *lists], schema=_ROWS)


def _batch_rows(keys: list[np.ndarray], signed: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The distinct signatures with one set each, a row for each group, and the pairs of sets that meet in this batch."""
    key, signature = np.concatenate(keys), np.concatenate(signed) >> np.uint64(64 - SIGNATURE_GROUP_BITS - 8 * SIGNATURE_BYTES)
    order = np.lexsort((key, signature))
    key, signature = key[order], signature[order]
    new = np.ones(len(key), bool)
    new[1:] = signature[1:] != signature[:-1]
    least = key[np.flatnonzero(new)[np.cumsum(new) - 1]]
    met = np.unique(np.stack([key[key != least], least[key != least]]), axis=1)
    if met.size:
        yield _one_row(met[0], pa.array(met[1].view(np.int64)), pa.nulls(met.shape[1], pa.int64()))
    key, signature = key[new], signature[new]
    groups, first = np.unique(signature >> np.uint64(8 * SIGNATURE_BYTES), return_index=True)
    ends = np.append(first, len(key)).astype(np.int32)
    packed = signature.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SIGNATURE_BYTES].tobytes()
    count = len(groups)
    yield pa.record_batch([
        pa.array(groups.astype(np.int32)),
        pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(ends * np.int32(SIGNATURE_BYTES)), pa.py_buffer(packed)]),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(key.view(np.int64))),
        pa.nulls(count, _LONGS), pa.nulls(count, _LONGS)], schema=_ROWS)


def _met_in_group(table: pa.Table) -> pa.Table:
    """The rows that were packed for no meeting, and each set with the smallest one that has a signature of it."""
    alone = pc.is_null(table["signatures"])
    rest, table = table.filter(alone), table.filter(pc.invert(alone))
    packed = np.frombuffer(b"".join(table["signatures"].to_pylist()), np.uint8).reshape(-1, SIGNATURE_BYTES)
    signature = np.zeros((len(packed), 8), np.uint8)
    signature[:, :SIGNATURE_BYTES] = packed
    signature, key = signature.view("<u8").ravel(), pc.list_flatten(table["set_keys"]).to_numpy()
    order = np.lexsort((key, signature))
    key, signature = key[order], signature[order]
    first = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])[:len(key)])
    least = np.repeat(key[first], np.diff(np.append(first, len(key))))
    met = np.unique(np.stack([key[key != least], least[key != least]]), axis=1)
    made = pa.table({"set_key": met[0], "other": met[1], "n_shingles": pa.nulls(met.shape[1], pa.int64())})
    return pa.concat_tables([made, pa.table([pc.list_flatten(rest[name]) for name in ("set_keys", "others", "numbers")],
                                            names=made.schema.names)])


def packed_steps(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending runs of integers as the steps between them, and where each run ends; ``ends`` begins with 0.

    A step takes one byte, and one more of 255 for each 255 in it.
    """
    before = np.append(0, values[:-1])
    before[ends[:-1]] = 0
    steps = values - before
    places = np.append(0, np.cumsum(steps // 255 + 1))
    packed = np.full(places[-1], 255, np.uint8)
    packed[places[1:] - 1] = steps % 255
    return packed, places[ends]


def unpacked_steps(packed: bytes) -> np.ndarray:
    """The run of integers behind one run of ``packed_steps``."""
    steps = np.frombuffer(packed, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _count_rows(waiting: list[np.ndarray]) -> pa.RecordBatch:
    """All values, as often as they occur, one row for each group of them."""
    values = np.sort(np.concatenate(waiting)).astype(np.int64)
    groups, first = np.unique(values >> (COUNT_BITS - COUNT_GROUP_BITS), return_index=True)
    packed, ends = packed_steps(values & ((1 << (COUNT_BITS - COUNT_GROUP_BITS)) - 1), np.append(first, len(values)))
    rows = pa.Array.from_buffers(pa.binary(), len(groups), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
    return pa.record_batch([pa.array(groups.astype(np.int32)), rows], names=["part", "shingles"])


def _shingle_counts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                _, shingles = shingle_sets(part, size)
                waiting.append((shingles >> np.uint64(64 - COUNT_BITS)).astype(np.uint32))
                held += len(shingles)
                if held >= FLUSH_SHINGLES:
                    yield _count_rows(waiting)
                    waiting, held = [], 0
        if held:
            yield _count_rows(waiting)

    return run


def _frequent_of_group(table: pa.Table) -> pa.Table:
    values = np.concatenate([unpacked_steps(row) for row in table["shingles"].to_pylist()])
    values, texts = np.unique(values, return_counts=True)
    group = table["part"][0].as_py() << (COUNT_BITS - COUNT_GROUP_BITS)
    return pa.table({"shingle": values[texts >= FREQUENT] + group, "texts": texts[texts >= FREQUENT]})


def frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Which upper bits belong to shingles that at least ``FREQUENT`` of all texts have.

    Any choice gives right results; this one saves work.
    """
    counts = texts.select("text").mapInArrow(_shingle_counts(size), "part int, shingles binary")
    found = (counts.groupBy("part").applyInArrow(_frequent_of_group, "shingle long, texts long")
             .orderBy(F.desc("texts"), "shingle").limit(MOST_FREQUENT).select("shingle"))
    frequent = np.zeros(1 << FREQUENT_BITS, bool)
    frequent[found.toArrow()["shingle"].to_numpy() >> (COUNT_BITS - FREQUENT_BITS)] = True
    return frequent


def set_names(rows: np.ndarray, shingles: np.ndarray, count: int) -> np.ndarray:
    """A hash of each of ``count`` sets; equal sets have equal ones."""
    return mix(_sums(rows, mix(shingles), count) + np.bincount(rows, minlength=count).astype(np.uint64))


def _named_texts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                names = set_names(*shingle_sets(part, size), len(part))
                yield pa.record_batch([pa.array(names.view(np.int64)), batch.column(0).slice(part.first_row, len(part))],
                                      names=["set_key", "text"])

    return run


def _signature_rows(size: int, percent: int, packed: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        keys, signed, waiting = [], [], 0
        for batch in batches:
            ids = batch.column(0)
            for part in text_slices(batch.column(1)):
                rows, shingles = shingle_sets(part, size)
                numbers = np.bincount(rows, minlength=len(part))
                set_keys = set_names(rows, shingles, len(part))
                yield _one_row(set_keys, ids.slice(part.first_row, len(part)), pa.array(numbers.astype(np.int64)))
                _, once = np.unique(set_keys, return_index=True)
                chosen = np.zeros(len(part), bool)
                chosen[once] = True
                used = chosen[rows]
                owner, found = signatures(rows[used], shingles[used], len(part), percent, frequent)
                keys.append(set_keys[owner])
                signed.append(found)
                waiting += len(found)
                if waiting >= FLUSH_SIGNATURES:
                    yield from _batch_rows(keys, signed)
                    keys, signed, waiting = [], [], 0
        if waiting:
            yield from _batch_rows(keys, signed)

    return run


def _set_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                rows, shingles = shingle_sets(part, size)
                ends = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))
                rest = [column.slice(part.first_row, len(part)) for column in batch.columns[1:]]
                made = pa.record_batch([sets, *rest], names=["shingles", *batch.schema.names[1:]])
                # other texts of a repeated identifier came along
                yield made.filter(pa.array(made["set_key"].to_numpy().view(np.uint64) == set_names(rows, shingles, len(part))))

    return run


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two sets share, as a square matrix; its diagonal is not filled."""
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    _, column, number = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((count, count), np.float32)

    wide = number[column] > WIDESPREAD
    _, place = np.unique(column[wide], return_inverse=True)
    columns, width = int(place.max(initial=-1)) + 1, max(64, (1 << 23) // max(1, count))
    for low in range(0, columns, width):
        a, b = np.searchsorted(place, [low, low + width])
        has = np.zeros((count, min(width, columns - low)), np.float32)
        has[owner[wide][a:b], place[a:b] - low] = 1
        common += has @ has.T

    column, owner = column[~wide], owner[~wide]
    for ahead in range(1, WIDESPREAD):
        at = np.flatnonzero(column[ahead:] == column[:-ahead])
        if not len(at):
            break
        np.add.at(common, (owner[at], owner[at + ahead]), 1)
        np.add.at(common, (owner[at + ahead], owner[at]), 1)
    return common


def _strips(count: int) -> Iterator[slice]:
    return (slice(low, low + 256) for low in range(0, count, 256))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union, as a square matrix."""
    sizes, common = np.array([len(s) for s in sets]), common_shingles(sets)
    found = np.zeros(common.shape, bool)
    for rows in _strips(len(sets)):
        both = common[rows].astype(np.int64)
        found[rows] = 100 * both >= percent * (sizes[rows, None] + sizes[None, :] - both)
    np.fill_diagonal(found, False)
    return found


def closed_labels(found: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The smallest label that each row reaches by links."""
    before = None
    while before is None or (labels != before).any():
        before = labels
        least = [np.where(found[rows], before[None, :], np.iinfo(np.int64).max).min(axis=1) for rows in _strips(len(found))]
        labels = np.minimum(before, np.concatenate(least))
    return labels


def _compare(percent: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        keys, once = np.unique(table["set_key"].to_numpy(), return_index=True)
        table = table.take(pa.array(once))
        flat = table["shingles"].combine_chunks()
        ends, values = flat.offsets.to_numpy(), flat.values.to_numpy()
        found = linked([values[a:b] for a, b in zip(ends[:-1], ends[1:])], percent)
        side = table["block"].to_numpy()
        counted = found if low == high else found & (side[:, None] != side[None, :])
        return pa.table({"set_key": pa.array(keys), "label": pa.array(closed_labels(found, keys)),
                         "n_links": pa.array(counted @ table["copies"].to_numpy())})

    return run


def join_similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Link texts whose shingle sets have 100 * intersection >= ``percent`` * union.

    Words are lower-cased over A-Z.  Returns per row ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest identifier reachable by links) and ``n_links`` (rows it is
    linked to directly).  Null, empty and blank texts have empty sets and are linked to nothing.
    Rows that repeat an identifier or have none are linked like others; ``component_id`` is null where no row that is
    reached has one.  Other columns are ignored.
    """
    texts = text_rows(docs, id_column, text_column)
    frequent = np.packbits(frequent_shingles(texts, shingle_words)).tobytes()
    rows = stored(texts.mapInArrow(_signature_rows(shingle_words, percent, frequent),
                                   "part int, signatures binary, set_keys array<long>, others array<long>, numbers array<long>")
                  .groupBy("part").applyInArrow(_met_in_group, "set_key long, other long, n_shingles long"), "signatures")
    members = rows.filter("n_shingles is not null").select("set_key", F.col("other").alias("doc_id"), "n_shingles")
    classes = (members.filter("n_shingles > 0").groupBy("set_key")
               .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n")))

    families = connected_components(rows.filter("n_shingles is null").select(F.col("set_key").alias("a"), F.col("other").alias("b")))
    families = families.unionAll(families.select("component", "component").distinct())
    candidates = stored(classes.join(families.withColumnRenamed("node", "set_key"), "set_key"), "families")
    blocks = candidates.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).alias("blocks"))
    blocked = candidates.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    columns = ["text", "component", "set_key", "copies", "block", "blocks"]
    # texts are fetched again by identifier, and the few sets that only rows without one have by their name
    nameless = (texts.filter("doc_id is null").select("text").mapInArrow(_named_texts(shingle_words), "set_key long, text string")
                .groupBy("set_key").agg(F.first("text").alias("text")))
    compared = (blocked.join(likely_rows(texts, candidates.filter("doc_id is not null"), "doc_id"), "doc_id").select(columns)
                .unionAll(blocked.filter("doc_id is null").join(nameless, "set_key").select(columns)))
    links = (compared.mapInArrow(_set_rows(shingle_words), "shingles array<long>, component long, set_key long, "
                                                           "copies long, block long, blocks long")
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
             .groupBy("component", "low", "high")
             .applyInArrow(_compare(percent), "set_key long, label long, n_links long"))
    links = stored(links, "links")

    joined = connected_components(links.select(F.col("set_key").alias("a"), F.col("label").alias("b")))
    counts = links.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    labelled = (classes.join(counts, "set_key", "left").join(joined.withColumnRenamed("node", "set_key"), "set_key", "left")
                .withColumn("component", F.coalesce("component", "set_key")))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = labelled.join(smallest, "component").select(
        "set_key", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return members.join(result, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
