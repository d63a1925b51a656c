"""Corpus reports: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.exact_dedup import exact_copies
from kestrel.llm.fill_in_middle import fill_in_middle, restored_text
from kestrel.llm.line_dedup import remove_repeated_lines
from kestrel.llm.mixing import MixPlan, fit_domains, fit_rates, with_rates
from kestrel.llm.packing import pack_texts
from kestrel.llm.personal_data import KINDS, example_labels, find_personal_data, fit_field, pattern_labels
from kestrel.llm.quality_ranking import fit_quality, measure_quality, score_quality
from kestrel.llm.quality_rules import MEASURES, choose_cutoffs, judge, measure_texts
from kestrel.llm.similarity_join import join_similar_texts
from kestrel.llm.substring_dedup import remove_repeated_passages
from kestrel.llm.tables import stored
from kestrel.llm.token_counts import count_tokens
from kestrel.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from kestrel.llm.whitening import whitened_vectors

#: Share of the tokens that each language gets in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document once passages of 20 words that stand earlier are removed."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"),
                       F.size("factors").cast("long").alias("n_factors"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a 4-word-shingle similarity of at least 0.85."""
    return join_similar_texts(_table(spark, folder, "documents"), shingle_words=4, percent=85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it.

    Cutoffs are chosen per language on the labelled documents, so that good ones are rarely rejected.
    """
    measured = stored(measure_texts(_table(spark, folder, "documents").select("doc_id", "lang", "text")), "measures")
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = measured.join(labels, "doc_id")
    judged = judge(measured, choose_cutoffs(labelled, "lang"), "lang")
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")


def mix_by_language(documents: DataFrame) -> MixPlan:
    """Fit rates that bring the tokens per language to their weights; languages are recognised from the texts.

    Every document is used at least once.
    """
    model = fit_domains(documents, "lang", list(LANGUAGE_WEIGHTS))
    return fit_rates(documents, model, LANGUAGE_WEIGHTS, least_rate=1.0)


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages reach their share of the training tokens."""
    documents = _table(spark, folder, "documents")
    mixed = with_rates(documents.select("doc_id", "text"), mix_by_language(documents))
    return mixed.select("doc_id", "n_tokens", "rate", "copies")


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of e-mail addresses, IP addresses, card and phone numbers in each document."""
    documents = _table(spark, folder, "documents")
    found = find_personal_data(documents, fit_field(pattern_labels(documents).unionAll(example_labels(spark))))
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(F.concat("found", "split", "added"), lambda s: F.struct(
        s["start"], F.array_position(kinds, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id", *[_number_of(kind) for kind in KINDS],
        F.sha2(F.encode(_span_text(F.col("found")), "UTF-8"), 256).alias("base_sha256"), _span_text(ordered).alias("spans"))


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stands for each group of identical texts: the one with the largest identifier."""
    return exact_copies(_table(spark, folder, "documents"), keep="largest")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 2048."""
    return count_tokens(_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > 2048)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that lie in three consecutive lines found earlier."""
    return remove_repeated_lines(_table(spark, folder, "documents"), window=3)


def _held_out() -> Column:
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the labelled documents, but for the fifth that is held out to measure the model."""
    return fit_toxicity(documents, labels.filter(~_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; ``held_out`` marks those whose labels the model never saw."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(documents, _table(spark, folder, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 1024."""
    return pack_texts(_table(spark, folder, "documents"), window=1024)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading principal components of every embedding, scaled to unit variance.

    ``deviation`` is null where it exceeds 64 bits.
    """
    white = whitened_vectors(_table(spark, folder, "embeddings"), components=8, scale=1024, shift=100000)
    return white.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                        "explained", "identity_error")


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document rearranged for training on missing middles, and of the text restored from it."""
    made = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"), seed=7)
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learnt from pairs of good and bad ones; ``held_out`` marks those whose labels the model never saw."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    measured = stored(measure_quality(_table(spark, folder, "documents")), "features")
    model = fit_quality(measured, _table(spark, folder, "labels").filter(~held_out))
    return score_quality(measured, model).select("doc_id", held_out.alias("held_out"), "score",
                                                 (F.col("score") >= 0.7).cast("int").alias("predicted"))
