"""The stages run one after another over whole small tables, plain and odd."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_one_copy(spark, name):
    import corpus_pipeline
    from panelcraft.sources.tables import cut_lineage

    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = first = spark.read.parquet(f"{root}/documents.parquet")
    counts = {}
    for stage, function in corpus_pipeline.STAGES:
        docs = cut_lineage(function(spark, docs, root), stage)
        counts[stage] = docs.count()
        if stage != "packing":
            assert docs.dtypes == first.dtypes
    assert first.count() > counts["quality"] >= counts["language"] > counts["near_duplicates"] > 0
    assert counts["packing"] == counts["mixture"] > 0
    assert docs.where("length > bucket_length").count() == 0


def test_batches_follow_the_written_order(spark, monkeypatch):
    import corpus_pipeline
    from panelcraft.llm import running_totals
    from panelcraft.sources.tables import cut_lineage

    monkeypatch.setattr(running_totals, "ROWS_PER_BLOCK", 50)
    # Two passes over the same ids: the second copy of a document comes 1,000 rows after the first.
    copies = spark.range(2_000).select(
        (F.col("id") % 1_000).alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 7 * 900 + 1).cast("int")).alias("text"),
        F.col("id").alias("at"))
    written = cut_lineage(copies.repartition(5).repartitionByRange(4, "at").sortWithinPartitions("at"), "copies")
    found = defaultdict(list)
    for r in corpus_pipeline.packing(spark, written, "").collect():
        found[r.bucket_length].append((r.batch, r.slot, r["at"]))
    assert sum(map(len, found.values())) == 2_000
    for places in found.values():
        order = [at for _, _, at in sorted(places)]
        assert order == sorted(order)


def test_stages_leave_other_columns_alone(spark, docs):
    import corpus_pipeline
    from panelcraft.sources.tables import cut_lineage

    named = {"_id": 11, "_before": 12, "rejected": 13, "n_words": 777, "copies": 14, "count": 15}
    rows = docs.withColumns({name: F.lit(value) for name, value in named.items()})
    rows = cut_lineage(rows.union(rows.where("doc_id % 2 = 0")), "rows")
    others = [c for c in rows.columns if c not in ("doc_id", "text", "lang", "source", "_extra")]
    constants = rows.select(*others).first()
    for stage, function in corpus_pipeline.STAGES[:-1]:
        out = cut_lineage(function(spark, rows, ""), stage)
        assert out.dtypes == rows.dtypes
        assert [tuple(r) for r in out.select(*others).distinct().collect()] == [tuple(constants)]
        if stage == "near_duplicates":
            assert out.count() == out.select("doc_id").distinct().count()
        rows = out
