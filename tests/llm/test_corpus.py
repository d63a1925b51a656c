"""The reports and the pipeline over the small tables, and over tables with nulls and repeats."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from kestrel.llm import queries
from kestrel.llm.personal_data import KINDS, pattern_spans


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_cover_every_document(spark, request, folder):
    folder = request.getfixturevalue(folder)
    count = spark.read.parquet(f"{folder}/documents.parquet").count()
    for report in (queries.repeated_passages, queries.similar_documents, queries.quality_verdicts, queries.language_mix,
                   queries.personal_data, queries.identical_documents, queries.token_counts, queries.repeated_lines,
                   queries.toxicity_scores, queries.middle_last_documents, queries.quality_scores):
        rows = report(spark, folder).select("doc_id").collect()
        assert len(rows) == count == len(set(rows)), report.__name__
    assert queries.packed_sequences(spark, folder).select("doc_id").distinct().count() == count


def test_good_documents_are_kept_and_toxic_ones_found(spark, sf001):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    verdicts = [r for r in queries.quality_verdicts(spark, sf001).collect() if r.doc_id in labels and not r.base_failed]
    good = [r.kept for r in verdicts if labels[r.doc_id].quality]
    assert good.count(False) <= 0.03 * len(good)
    scores = [r for r in queries.toxicity_scores(spark, sf001).collect() if r.doc_id in labels]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scores)
    held_out = [(r.predicted == labels[r.doc_id].toxic) for r in scores if r.held_out]
    assert sum(held_out) > 0.85 * len(held_out)
    ranked = [r for r in queries.quality_scores(spark, sf001).collect() if r.doc_id in labels]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in ranked)
    assert sum(r.predicted == labels[r.doc_id].quality for r in ranked if r.held_out) > 0.95 * sum(r.held_out for r in ranked)


def test_rearranged_documents_restore_exactly(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in queries.middle_last_documents(spark, odd).collect():
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whitened_embeddings_have_unit_covariance(spark, request, folder):
    rows = queries.whitened_embeddings(spark, request.getfixturevalue(folder)).toPandas()
    white = rows.sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(-1, 8)
    assert len(white) == rows.n[0] and abs(white.T @ white / len(white) - [[i == j for i in range(8)] for j in range(8)]).max() < 1e-9


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").isEmpty()
    assert 0.5 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()


def test_personal_data_columns(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in queries.personal_data(spark, odd).collect():
        spans = pattern_spans(texts[row.doc_id])
        written = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in spans) for kind in KINDS]
        assert set(written) <= set(row.spans.split(","))


def test_dedup_stages_tell_rows_apart_without_identifiers(documents, spark):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(None, "clean text"), (None, "other text"), (None, "same"), (5, "same"), (3, "same"), (7, "loaded twice"),
            (7, "loaded twice"), (8, long), (8, long + " end"), (None, None)]
    exact = corpus_pipeline.drop_copies(spark, documents(rows), "")
    assert sorted(map(str, map(tuple, exact.collect()))) == sorted(map(str, [
        (None, "clean text"), (None, "other text"), (3, "same"), (7, "loaded twice"), (8, long), (8, long + " end"), (None, None)]))
    near = corpus_pipeline.drop_near_copies(spark, documents(rows[:2] + rows[7:9]), "").collect()
    assert sorted(str(r.doc_id) for r in near) == ["8", "None", "None"]


def test_stages_keep_other_columns_and_odd_rows(documents, spark, sf001):
    """Columns named like the operators' own come back unchanged, from tables with nulls, repeated rows and long texts, and from empty ones."""
    rows = [(None, None), (1, ""), (2, " \n"), (3, "ein kurzer Text"), (3, "ein kurzer Text"), (4, "word " * 200_000), (None, "no name here")]
    names = ["score", "row_key", "rate", "copies", "n_tokens", "copy", "keep_id", "component", "group", "Label"]
    docs = documents(rows).selectExpr("*", "cast(null as string) as lang", *[f"concat('{name}', length(text)) as {name}" for name in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        before = {tuple(row) for row in docs.collect()}
        after = [tuple(row) for row in kept.collect()]
        assert set(after) <= before, name
        assert len(set(after)) == {"exact dedup": 5}.get(name, 6), name
        assert stage(spark, docs.limit(0), sf001).count() == 0
    packed = corpus_pipeline.pack(spark, docs, sf001)
    assert packed.filter("start = 0").count() == len(rows)
    assert corpus_pipeline.pack(spark, docs.limit(0), sf001).count() == 0
