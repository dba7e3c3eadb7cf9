"""The corpus pipeline on a small table with planted copies, shared lines and odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, table, prose, odd_rows, scratch):
    draw = random.Random(8)
    notice = prose(900, 60).replace("\n", " ")
    clean = [(i, prose(i, 90 + i)) for i in range(100, 140)]
    noticed = [(200 + i, f"{prose(200 + i, 120)}\n{notice}") for i in range(4)]
    # Copies with a few edited words, in lines of twelve words and in a single long line.
    copies = []
    for i in range(6):
        words = clean[i][1].split(" ")
        words[draw.randrange(len(words))] = "edited"
        copies.append((300 + i, " ".join(words)))
        copies.append((400 + i, prose(500 + i // 3, 100).replace("\n", " ") + f" edited{i}"))
    shouted = [(600 + i, "!!! BUY $$$ " * 40 + str(i)) for i in range(40)]
    rows = [*odd_rows, *clean, *noticed, *copies, *shouted, clean[0]]
    table(rows).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 600), 0) for i, _ in [*clean[::2], *noticed[:2], *shouted[::2]]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        columns, docs = docs.columns, spark.read.parquet(f"{scratch}/{name}")
        assert name == "packing" or docs.columns == columns
        left[name] = [r.doc_id for r in docs.collect()]
    assert not {i for i, _ in shouted} & set(left["quality"])
    assert {i for i, _ in [*clean, *noticed]} <= set(left["packing"])
    assert left["near_duplicates"].count(100) == 1
    # The first copy of each text that has no original stays.
    assert {i for i, _ in copies} & set(left["packing"]) == {400, 403}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{scratch}/personal_data").collect()}
    assert [notice in texts[200 + i] for i in range(4)] == [True, False, False, False]
    assert set(left["packing"]) == {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()}
