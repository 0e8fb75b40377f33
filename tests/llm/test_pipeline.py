"""The corpus pipeline, stage by stage, on odd rows and on an empty table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, odd_docs, no_docs, odd_texts, tmp_path):
    base = str(tmp_path)
    item = " ".join(odd_texts[16].split()[30:60])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    docs, kept = odd_docs, []
    for name, stage in corpus_pipeline.STAGES:
        path = f"{base}/{name}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns[:len(odd_docs.columns)] == odd_docs.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    every = set(odd_texts)
    # 10 and 11 are one word that fits both languages, 17 is one letter repeated.
    assert kept[0] - {None} == every - {6, 7, 8, 9, 10, 11, 17}
    assert kept[1] - {None} == every - {6, 7, 8, 9, 10, 11, 17, 2, 3, 4}
    assert kept[2] == kept[1] - {16} and kept[3] == kept[2]
    assert kept[4] <= kept[3] and len(kept[4]) >= 5
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, base).count() == 0
