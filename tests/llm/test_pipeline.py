"""The stages from documents to training sequences on small odd tables, and columns named like the operators' own."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracksight.llm import class_model, mixing, packing, personal_data, quality_rules, repeats, simhash, toxicity
from tracksight.llm.queries import ranks_path

CLASHING = ["row", "key", "own", "name", "steps", "uniform", "order", "copies", "id", "hash", "bytes", "text_hash", "places", "runs",
            "fingerprint", "component_id", "node", "component", "seen", "word", "n", "found", "pieces", "filled", "a.b"]


@pytest.fixture()
def wide_docs(docs):
    return docs.select("*", *(F.lit("x").alias(c) for c in CLASHING))


def test_every_stage_takes_odd_rows(spark, wide_docs):
    """The address is made up for the test."""
    before = wide_docs.withColumn("text", F.when(F.col("doc_id") == 1, F.concat("text", F.lit(" ann@example.com"))).otherwise(F.col("text")))
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        after = stage(spark, before, "")
        rows = after.collect()
        assert rows, name
        if i < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == before.columns, name
            before = spark.createDataFrame(rows, before.schema)
        if name == "personal data":
            assert all("ann@" not in r.text for r in rows) and any("<email>" in r.text for r in rows if r.doc_id == 1)


def test_nothing_and_rejected_rows_flow_through(spark, docs, no_docs, tmp_path):
    for name, table in {"none": no_docs, "poor": docs.where("text is null or length(text) < 20")}.items():
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        assert corpus_pipeline.run(spark, str(tmp_path / name)).count() == 0


def test_whole_run_keeps_texts(spark, docs, tmp_path):
    """Every sequence is gapless, and every packed document is one that the rules accept."""
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    good = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert {p.doc_id for p in pieces} <= good
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id] and len(np.frombuffer(p.tokens, "<u4")) == p.length
        filled[p.sequence_id] += p.length


def test_other_operators_ignore_clashing_columns(wide_docs, docs, scratch):
    n = docs.count()
    assert simhash.near_duplicates(wide_docs, scratch).count() == repeats.without_repeats(wide_docs).count() == n
    assert wide_docs.select(personal_data.find()).count() == n
    assert class_model.score(wide_docs, class_model.fit(wide_docs, scratch, n_classes=4, sweeps=1), scratch).count() == n
    assert mixing.mix(wide_docs, scratch).columns == ["row", "copy"]
    assert packing.pack(wide_docs, ranks_path(), scratch).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    model = toxicity.fit(wide_docs.withColumn("toxic", F.col("doc_id") % 2), scratch)
    assert wide_docs.select(model.score()).count() == n
