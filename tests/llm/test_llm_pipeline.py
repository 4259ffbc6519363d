"""The corpus pipeline over the small tables, and over tables with odd rows."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_and_shards_everything(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, data_dir).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns and 0.7 * before < docs.count() <= before
        before = docs.count()
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [*columns, "shard", "slot"]
    assert result.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in ("red", "blue", "green", "grey")]
    data = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[3]),
            (None, texts[3]), (None, texts[0])]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, texts[0]), (2, texts[1]), (3, texts[2]), (None, texts[3])],
                                                       key=str)
