"""Row filters on costly columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_computed(rows: DataFrame, condition: Column | str) -> DataFrame:
    """Filter by columns after they are computed. A plain filter moves below
    the columns it reads and computes their parts anew at every mention."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    return rows.withColumn("_place", F.monotonically_increasing_id()).where((F.col("_place") >= 0) & condition).drop("_place")
