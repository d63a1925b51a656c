"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two of its line boundaries into prefix, middle and suffix, and written with the middle last.
The cuts follow from a hash of the seed and the identifier, so a rerun makes the same cuts whatever
the partitions are.  The boundaries of a text lie in a ``BoundarySet``, which gives the place of any line's end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.boundaries import BoundarySet
from kestrel.llm.text import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

_RESULT = T.StructType([T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                        T.StructField("output", T.StringType())])


def line_ends(text: bytes) -> np.ndarray:
    """The byte position after each line; a last line needs no line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the identifier alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def _characters(text: bytes) -> int:
    return len(text.decode())


def rearranged(text: bytes, doc_id: int | None, seed: int, percent: int, suffix_first_percent: int) -> tuple:
    """(lines, form, characters before the middle, characters in it, output) of one text."""
    ends = BoundarySet(line_ends(text))
    count = len(ends)
    one, two, use, order = draws(seed, doc_id)
    if not text or use % 100 >= percent or any(mark in text for mark in _MARKS):
        return count, "plain", None, None, text
    low, high = sorted((one % (count + 1), two % (count + 1)))
    low, high = (ends.select(k - 1) if k else 0 for k in (low, high))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    p, s, m = _MARKS
    first = order % 100 < suffix_first_percent
    output = b"".join([s, suffix, p, prefix, m, middle] if first else [p, prefix, s, suffix, m, middle])
    return count, "spm" if first else "psm", _characters(prefix), _characters(middle), output


def fill_in_middle(docs: DataFrame, seed: int, percent: int = 100, suffix_first_percent: int = 50,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with its columns and the rearranged text as ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``.  Texts stay plain if they are
    empty, hold one of the marks ``<P>``, ``<S>`` and ``<M>``, or fall outside the ``percent`` to rearrange.  ``n`` counts lines;
    ``prefix_chars`` and ``middle_chars`` are null for plain texts.  A null text counts as empty.  Rows with one
    identifier are cut at the same shares of their lines; those without share one draw.  Columns with these names are replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c not in _RESULT.names])
    names = [*kept.columns, *_RESULT.names]
    id_at, text_at = names.index(id_column), names.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in batches:
            for part in text_slices(batch.column(text_at)):
                rows = batch.slice(part.first_row, len(part))
                made = [rearranged(part.text(i), doc_id, seed, percent, suffix_first_percent)
                        for i, doc_id in enumerate(rows.column(id_at).to_pylist())]
                yield pa.record_batch([*rows.columns, *[pa.array(c, kind) for c, kind in zip(zip(*made), kinds)]],
                                      names=names)

    return kept.mapInArrow(run, T.StructType([*kept.schema, *_RESULT]))


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form."""
    def parts(*marks: str) -> tuple[Column, Column, Column]:
        head = F.split(output, marks[1], 2)
        tail = F.split(head[1], marks[2], 2)
        return F.substring(head[0], len(marks[0]) + 1, 1 << 30), tail[0], tail[1]

    prefix, suffix, middle = parts(PREFIX, SUFFIX, MIDDLE)
    suffix_2, prefix_2, middle_2 = parts(SUFFIX, PREFIX, MIDDLE)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_2, middle_2, suffix_2)).otherwise(output))
