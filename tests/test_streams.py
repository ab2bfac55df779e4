"""Streams read a table stored as one file or as a folder of part files alike."""

from __future__ import annotations

import pytest

from focuslens.plans import catalog


@pytest.mark.parametrize("query, table", [(catalog.stream_ingest_payloads, "payloads"),
                                          (catalog.stream_sessionize_samples, "focus_samples")])
def test_folder_tables_stream_like_files(spark, tables, tmp_path, query, table):
    root = f"{tables}/sf0.001"
    spark.read.parquet(f"{root}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    whole, parts = (sorted(map(str, query(spark, folder).collect())) for folder in (root, str(tmp_path)))
    assert whole and whole == parts
