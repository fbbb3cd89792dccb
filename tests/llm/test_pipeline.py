"""The whole pipeline over the small tables and the copy with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_end_in_packed_rows(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, count = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES[:2]:
            docs = stage(spark, docs, folder)
            assert docs.columns == columns
            assert 0.3 * count < docs.count() <= count
        packed = corpus_pipeline.run(spark, folder)
        assert packed.columns[0] == "ids" and packed.count() > 0
        assert {len(r.ids) for r in packed.select("ids").collect()} == {4 * 2048}


def test_rows_without_an_id_and_with_a_shared_id(spark, documents, tmp_path):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(40)) for x in ("a", "bb", "ccc", "dddd"))
    rows = [(None, a), (None, a), (None, b), (1, b), (2, c), (2, d), (2, None), (3, c), (None, c + " more")]
    docs = documents(rows)
    for some in (docs, docs.repartition(5)):
        kept = corpus_pipeline.one_of_each_group(spark, some, "")
        assert kept.columns == docs.columns
        assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, a), (1, b), (2, d), (3, c)}
        assert kept.count() == 4
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.free_of_benchmarks(spark, kept, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in left) == [1, 2, 3]
