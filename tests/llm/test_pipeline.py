"""The stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice("ba do ki lemu norati pesolu rimato".split()) + r.choice("sutede vokani zelupi mo ra".split()) for _ in range(n))


def test_pipeline_returns_texts_of_clean_documents(spark, tmp_path):
    passage = prose(30, 99)
    rows = [(k, prose(50, k), "a") for k in range(20)]
    rows += [(20, prose(50, 3), "a"), (21, passage, "a"), (5, prose(50, 77), "a"), (None, prose(50, 78), None), (22, None, "a"), (23, "", "a")]
    columns = "doc_id long, text string, source string"
    tables = {
        "documents": spark.createDataFrame(rows, columns),
        "benchmark": spark.createDataFrame([("q", passage)], "item_id string, text string"),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {text for _, text in ((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, tables["documents"], str(tmp_path)).collect())}
    assert kept == {text for _, text, _ in rows}
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    given = {(i, text) for i, text, _ in rows}
    assert out and all((r.doc_id, r.text) in given and r.text != passage and r.doc_id != 20 for r in out)
    assert len({(r.shard, r.slot) for r in out}) == len(out)
