"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.exact_dedup import exact_copies
from kestrel.llm.mixing import with_rates
from kestrel.llm.packing import pack_texts
from kestrel.llm.queries import mix_by_language, toxicity_model
from kestrel.llm.similarity_join import join_similar_texts
from kestrel.llm.tables import stored
from kestrel.llm.toxicity import score_toxicity


def _plain(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` under column names that no operator uses, and what its identifier and text are called there."""
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names["doc_id"], names["text"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    Empty and null texts are harmless.  Repeated rows get one verdict; rows without a ``doc_id`` are judged like all others.
    """
    model = toxicity_model(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    plain, _, text = _plain(docs)
    return score_toxicity(plain, model, text_column=text).filter("score < 0.5").drop("score").toDF(*docs.columns)


def _one_of_each(docs: DataFrame, grouped: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group; ``grouped`` gives (row_key, group) of rows with a ``row_key``.

    Rows are told apart by a key of their own, so those without a ``doc_id`` or with a repeated one count like all others.
    """
    plain, doc_id, text = _plain(docs)
    keyed = stored(plain.withColumn("row_key", F.monotonically_increasing_id()), "keyed")
    identifier = F.col(doc_id)
    first = (grouped(keyed, text).join(keyed.select("row_key", doc_id), "row_key").groupBy("group")
             .agg(F.min(F.struct(identifier.isNull().alias("missing"), identifier, "row_key")).alias("first")))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").drop("row_key").toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts; null and empty texts are one group."""
    return _one_of_each(docs, lambda keyed, text: exact_copies(keyed, "row_key", text).select(
        F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar word sequences (five words, 0.8); texts without words all stay."""
    return _one_of_each(docs, lambda keyed, text: join_similar_texts(keyed, "row_key", text, shingle_words=5, percent=80).select(
        F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its rate asks for, at least once, so that languages reach their weights.

    Languages are recognised from the texts, so a null ``lang`` does no harm.  Texts without words are kept as they are.
    """
    plain, doc_id, text = _plain(docs)
    mixed = with_rates(plain, mix_by_language(docs.select("doc_id", "lang", "text")), doc_id, text)
    return (mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("copies", F.lit(1)))))
            .select(*plain.columns).toDF(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 1024 tokens.

    A null or empty text is just its end token.  Rows without a ``doc_id`` or with a repeated one are packed like all others.
    """
    return pack_texts(docs, window=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram jaccard join", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
