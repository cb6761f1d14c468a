"""The corpus pipeline from end to end, on documents with awkward columns and rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the stages use for columns of their own.
NAMES = ["words", "cut", "whole", "spans", "exact", "taken", "size", "place", "hash", "root"]


def awkward(docs):
    return docs.select("*", *(F.lit(i).alias(name) for i, name in enumerate(NAMES)))


def test_stages_keep_other_columns(spark, data_root):
    """Every stage but the last returns the columns it was given, with their values."""
    docs = awkward(spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")))
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).union(docs.limit(5)).withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.union(odd).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, data_root).cache()
        assert found.columns == docs.columns and not found.isEmpty()
        assert found.select(*(f"`{n}`" for n in NAMES)).distinct().collect() == [tuple(range(len(NAMES)))]
        assert found.where(F.col("n_chars") != F.length("text")).isEmpty()
        docs = found
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_root)
    assert encoded.count() == docs.count() and encoded.where("NOT round_trip").isEmpty()


@pytest.mark.parametrize("rows", [0, 200])
def test_the_whole_run(spark, data_root, tmp_path, rows):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    awkward(docs).limit(rows).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in encoded.columns and (encoded.count() > 50) == (rows > 0)
