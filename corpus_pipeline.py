"""From raw documents to packed training sequences.

Toxic documents go first, then those that fail the quality rules, then all but
one of each group of near copies; the rest is tokenised and packed. Each stage
takes the session, the documents that the stage before it kept, and the folder
that holds the ``labels`` table; its result is written and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from focuslens.llm.near_duplicates import distinct_documents
from focuslens.llm.packing import pack, token_pieces
from focuslens.llm.quality_rules import good_documents
from focuslens.llm.toxicity import civil_documents
from focuslens.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    return civil_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return distinct_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all tokens in sequences of at most 1,024."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
