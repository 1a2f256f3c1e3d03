"""The stages from raw documents to training sequences, on a small table."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, found string, key int"
#: Made-up vocabularies that stand for two languages.
WORDS = {"xx": "the of and house river stone bridge window with under".split(),
         "yy": "la y del casa puente ventana piedra bajo arroyo sobre".split()}


def made_documents(n=60):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        lang = "xx" if i % 2 else "yy"
        text = " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "ia", "ol"]) for _ in range(80))
        rows.append((i, text, None if i == 7 else lang, "web", len(text), f"f{i}", i))
    return rows


def test_run(spark, tmp_path):
    rows = made_documents()
    copy, leak = rows[3][1], rows[4][1]
    # The address is made up for the test.
    private = rows[5][1] + " write to ana.perez@example.org today"
    rows[5] = (5, private, "xx", "web", len(private), "f5", 5)
    rows += [(100, copy, "xx", "web", 1, "f", 1), (101, None, None, None, None, None, None), (102, "", "xx", "web", 0, "f", 1),
             (103, "12 34 !!", "xx", "web", 8, "f", 1)]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items = [(1, " ".join(leak.split()[20:45])), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    kept = {r.doc_id: r for r in kept.collect()}
    assert set(kept) == set(range(60)) - {4}
    assert kept[7].lang == "xx" and (kept[9].found, kept[9].key) == ("f9", 9)
    assert "ana.perez" not in kept[5].text and kept[5].n_chars == len(kept[5].text)
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(kept)


def test_stages_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
