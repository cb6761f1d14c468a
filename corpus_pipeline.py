"""Prepare a corpus for training: filter, deduplicate, redact, mix and encode.

Each stage reads the table that the one before has written.  All but the last
return documents with the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfolio.llm.mixing import draw_mix
from panelfolio.llm.pieces import encode_documents
from panelfolio.llm.privacy import redact
from panelfolio.llm.quality import keep_sound
from panelfolio.llm.similar import keep_one_of_each
from panelfolio.llm.steps import settle
from panelfolio.llm.text import read_documents
from panelfolio.store import TableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_sound(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same word shingles."""
    return keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut documents so that every source has its share of the words."""
    return draw_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into vocabulary ids that decode to the same texts."""
    return encode_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    store = TableStore.for_run(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        docs = settle(store, stage(spark, docs, sf_dir), f"stage_{i}")
    return docs
