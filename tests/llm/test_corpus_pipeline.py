"""The pipeline's stages on made-up documents with one fault each."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline


def test_faulty_documents_go_and_clean_ones_stay(spark, scratch):
    rand = random.Random(11)
    fresh = lambda n=80: " ".join(f"{rand.choice('abcdefghij')}{rand.randrange(900)}" for _ in range(n))
    item, passage, copied = fresh(30), fresh(60), fresh()
    clean = [(i, fresh()) for i in range(40)]
    junk = [(100 + i, "buy now cheap " * 30 + fresh(5)) for i in range(12)]
    rows = clean + junk + [
        (200, copied), (201, copied), (202, copied + " more"), (210, fresh() + " " + passage), (211, passage + " " + fresh()),
        (220, fresh() + " " + item + " " + fresh()), (230, None), (231, ""), (None, fresh()), clean[3],
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, _id int"
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), "k", 1) for i, t in rows], schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in clean[:30]] + [(i, 0, 0) for i, _ in junk[:8]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, left = pipeline.read_table(spark, scratch, "documents"), []
    columns = docs.columns
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, scratch), "stage")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name == "repeated passages":
            found = docs.collect()
            texts = {r.doc_id: r.text for r in found}
            assert [r.text for r in found if r.doc_id == clean[3][0]] == [clean[3][1]]
        assert name == "packing" or docs.columns == columns
    quality, near, _, clear, packed = left
    every = {i for i, _ in rows}
    assert every - quality == {i for i, _ in junk}
    assert quality - near == {201, 202}
    assert passage[20:-20] not in texts[210] + texts[211] and texts[5] == clean[5][1]
    assert near - clear == {220} and packed == clear


def test_one_row_of_each_group_keeps_its_text(spark, scratch):
    """Made-up documents that come twice, with and without an id, or as near copies under one id."""
    rand = random.Random(12)
    twice, no_id, shared_id, alone, other = (" ".join(f"{rand.choice('abcdefghij')}{rand.randrange(900)}" for _ in range(80)) for _ in range(5))
    rows = [(1, twice), (1, twice), (None, no_id), (None, no_id), (None, no_id + " more"), (2, shared_id), (2, shared_id + " more"),
            (3, alone), (None, other), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    single = pipeline.stored(pipeline.drop_near_duplicates(spark, docs, scratch), "single")
    left = pipeline.stored(pipeline.cut_repeated_passages(spark, single, scratch), "left")
    texts = sorted((r.text or "").removesuffix(" more") for r in left.collect())
    assert texts == sorted(["", "", twice, no_id, shared_id, alone, other])
    assert sum(r.length for r in pipeline.pack(spark, left, scratch).where("doc_id = 1").collect()) > 80


def test_run_gives_the_packed_pieces(spark, small_dir):
    pieces = pipeline.run(spark, small_dir)
    assert pieces.count() >= 100 and "sequence_id" in pieces.columns
