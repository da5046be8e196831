import os
import sys

from conftest import data_dir

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_some_documents(spark):
    root = data_dir("sf0.001")
    documents = docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == documents.columns
        assert docs.count() * 0.5 < kept.count() <= docs.count(), name
        docs = kept
    assert corpus_pipeline.run(spark, root).count() == docs.count()
