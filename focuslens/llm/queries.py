"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``embeddings`` and ``pages`` as ``<table>.parquet``. Vocabulary
files are read from the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from focuslens.llm.first_fit_packing import pack_groups
from focuslens.llm.infilling import fill_in_middle, original_text
from focuslens.llm.license_scan import scan_licenses
from focuslens.llm.near_duplicates import near_duplicates
from focuslens.llm.packing import pack, token_pieces
from focuslens.llm.piece_transducer import encode_pieces
from focuslens.llm.quality_rules import quality_report
from focuslens.llm.shards import assign_shards
from focuslens.llm.token_files import token_digests, write_token_files
from focuslens.llm.toxicity import toxicity_report
from focuslens.llm.vector_links import vector_groups
from focuslens.llm.warc import read_records, write_archives


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies and the document kept of it, for every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids and read their places and checksums back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return token_digests(write_token_files(docs, _vocabulary("byte_bpe_50k.json")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 1,024."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack(token_pieces(docs, _vocabulary("byte_bpe_50k.json")))


def grouped_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 1,024, packed in random groups."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_groups(token_pieces(docs, _vocabulary("byte_bpe_50k.json"), end_id=0))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document rearranged for infilling, and of the text rebuilt from that."""
    rows = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(), 256).alias("restored_sha256"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    return read_records(write_archives(spark.read.parquet(f"{root}/pages.parquet")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    rows = quality_report(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in eight shards of nearly equal bytes."""
    rows = assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_report(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of near copies of every embedding."""
    return vector_groups(spark.read.parquet(f"{root}/embeddings.parquet"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a proof."""
    return encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), _vocabulary("piece_bpe_32k.model"))
