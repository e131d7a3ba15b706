"""The corpus pipeline on a folder of tables."""

import os

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_keep_columns_and_reach_sequences(spark, tmp_path):
    docs = documents(spark).selectExpr("doc_id", "text", "'en' lang", "'s' source", "cast(length(text) as long) n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
    # 60 texts and 10 odd ones, of which 4 have no words, 2 repeat the first
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == 70 - 3 - 2


def test_real_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert corpus_pipeline.run(spark, base).count() > 0
