"""Removal of lines that lie in a repeated window of consecutive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import text_rows


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 3) -> DataFrame:
    """Remove every line covered by ``window`` consecutive lines that also start earlier in the corpus.

    Earlier means a smaller identifier, or an earlier line of the same text.  Windows are judged on the input and
    overlap, so a long repeated passage goes as a whole while a single common line stays.  Lines end at
    a line feed.  Returns ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` (the lines left).  Null and empty texts
    have no lines and an empty result.  Rows without an identifier come back whole; rows that repeat
    one count as one text.  Other columns are ignored.
    """
    split = F.when(F.length("text") > 0, F.split("text", "\n", -1)).otherwise(F.array().cast("array<string>"))
    # exploding an array of one array makes Spark split each text once, however often the lines are read
    texts = text_rows(docs, id_column, text_column).select("doc_id", F.explode(F.array(split)).alias("lines"))

    # two 64-bit hashes stand for a window, so that different ones do not meet by chance in a large corpus
    hashes = lambda run: F.struct(F.xxhash64(run).alias("one"), F.xxhash64(F.lit(1), run).alias("two"))
    size = F.size("lines") - (window - 1)
    runs = F.arrays_zip(*[F.slice("lines", i + 1, size).alias(f"line{i}") for i in range(window)])
    windows = (texts.filter((size > 0) & F.col("doc_id").isNotNull())
               .select("doc_id", F.posexplode(F.transform(runs, hashes)).alias("line", "hash")))
    first = (windows.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.max(F.struct("doc_id", "line")).alias("last"))
             .filter("first != last").select("hash", "first"))
    later = windows.join(first, "hash").filter(F.struct("doc_id", "line") != F.col("first"))
    covered = later.groupBy("doc_id").agg(F.collect_set("line").alias("starts")).select(
        "doc_id", F.array_distinct(F.flatten(F.transform(
            "starts", lambda line: F.sequence(line, line + (window - 1))))).alias("covered"))

    numbers = F.when(F.size("lines") > 0, F.sequence(F.lit(0), F.size("lines") - 1)).otherwise(F.array().cast("array<int>"))
    left = F.transform(F.array_except(numbers, "covered"), lambda line: F.get("lines", line))
    return texts.join(covered, "doc_id", "left").select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join(F.when(F.col("covered").isNull(), F.col("lines")).otherwise(left), "\n").alias("text"))
