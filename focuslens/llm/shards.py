"""Shards of nearly equal bytes that keep equal texts together.

Texts are put in order of their hash. The units of the cut are narrow hash
ranges, so copies of a text never part. Units that are large beside a shard are
dealt first, each to the least loaded shard. The others are cut into consecutive
ranges that fill the shards up: the smallest capacity at which greedy filling needs
no more shards than wanted is found by binary search over the ordered unit sizes.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from focuslens.session import written

# Hash ranges: the units that a cut can't split. Their number bounds what one task sums up.
UNIT_BITS = 16
# A unit is large from this part of the average shard on, so at most as many a shard are dealt one by one.
LARGE = 16


def _opened(loads: list[int], shard: Column, unit: Column) -> Column:
    """Load of a shard, by its place in ``loads``, after its first unit."""
    return unit["size"] + F.coalesce(F.get(F.array(*[F.lit(load).cast("long") for load in loads]), shard), F.lit(0))


def _shards_needed(capacity: Column, loads: list[int]) -> Column:
    """Number of shards of ``capacity`` that greedy filling takes."""
    def put(now: Column, unit: Column) -> Column:
        full = now["load"] + unit["size"] > capacity
        return F.struct(F.when(full, _opened(loads, now["shards"], unit)).otherwise(now["load"] + unit["size"]).alias("load"),
                        (now["shards"] + full.cast("int")).alias("shards"))

    return F.aggregate("units", F.struct(F.lit(loads[0]).cast("long").alias("load"), F.lit(1).alias("shards")), put)["shards"]


def _first_units(capacity: Column, loads: list[int]) -> Column:
    """The units at which greedy filling opens another shard."""
    def put(now: Column, unit: Column) -> Column:
        full = now["load"] + unit["size"] > capacity
        opened = _opened(loads, F.size(now["cuts"]) + 1, unit)
        return F.struct(F.when(full, opened).otherwise(now["load"] + unit["size"]).alias("load"),
                        F.when(full, F.array_append(now["cuts"], unit["unit"])).otherwise(now["cuts"]).alias("cuts"))

    start = F.struct(F.lit(loads[0]).cast("long").alias("load"), F.array().cast("array<int>").alias("cuts"))
    return F.aggregate("units", start, put)["cuts"]


def deal_large(units: DataFrame, shards: int) -> tuple[dict[int, int], list[int]]:
    """The shard of every large unit, and the load that each shard has of them."""
    total = units.agg(F.sum("size")).first()[0] or 0
    held, loads = {}, [0] * shards
    for row in units.where(F.col("size") * (LARGE * shards) > total).orderBy(F.desc("size"), "unit").collect():
        held[row["unit"]] = shard = loads.index(min(loads))
        loads[shard] += row["size"]
    return held, loads


def shard_cuts(units: DataFrame, loads: list[int]) -> DataFrame:
    """One row (capacity, cuts) for ``units(unit, size)`` in order of ``unit``,
    put in shards that hold ``loads`` already: the least capacity that suffices,
    and the first unit of every shard but the first. No row for no units."""
    line = units.agg(F.sort_array(F.collect_list(F.struct("unit", "size"))).alias("units"),
                     (F.sum("size") + sum(loads)).alias("total"), F.max("size").alias("largest")).where("total is not null")
    bounds = F.struct(F.greatest("largest", F.ceil(F.col("total") / len(loads))).cast("long").alias("low"),
                      F.col("total").alias("high"))

    def halve(now: Column, _: Column) -> Column:
        middle = F.floor((now["low"] + now["high"]) / 2).cast("long")
        return F.when(now["low"] >= now["high"], now).when(
            _shards_needed(middle, loads) <= len(loads), F.struct(now["low"].alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), now["high"].alias("high")))

    line = written(line.select("units", F.aggregate(F.sequence(F.lit(1), F.lit(62)), bounds, halve)["high"]
                               .alias("capacity")), "shard-capacity")
    return line.select("capacity", _first_units(F.col("capacity"), loads).alias("cuts"))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    Slots number a shard's rows from 0 without gaps, in hash order and then by
    doc_id. Null doc_ids come first; repeated rows get slots of their own. With
    fewer units than shards the last shards stay empty. Other columns are not
    read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.shiftrightunsigned(F.xxhash64(text), 64 - UNIT_BITS).cast("int").alias("unit"))
    # A sorted table with each row's file-like part and place makes global numbering a matter of small sums.
    place = F.monotonically_increasing_id()
    rows = written(rows.repartitionByRange("unit", "doc_id").sortWithinPartitions("unit", "doc_id").select(
        "*", F.shiftright(place, 33).cast("int").alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")),
        "sharded")
    units = rows.groupBy("unit").agg(F.sum("size").alias("size"))
    held, loads = deal_large(units, shards)
    # Shards that are above the average of those still open take nothing more.
    free = sorted(range(shards), key=loads.__getitem__)
    left = units.where(~F.col("unit").isin(list(held)))
    rest = left.agg(F.sum("size")).first()[0] or 0
    while loads[free[-1]] * len(free) > rest + sum(loads[shard] for shard in free):
        free.pop()
    line = shard_cuts(left, [loads[shard] for shard in free]).first()
    cuts = line["cuts"] if line else []

    # Runs of units that lie in one shard; a shard can have several.
    starts = sorted({0, *cuts, *held, *(unit + 1 for unit in held)})
    owners = [held.get(unit, free[bisect_right(cuts, unit)]) for unit in starts]
    run = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("unit"))) - 1
    rows = rows.withColumn("run", run).withColumn("shard", F.get(F.array(*map(F.lit, owners)), F.col("run")))
    parts = rows.groupBy("shard", "run", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("shard").orderBy("part", "run").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
    return rows.join(parts.drop("n", "first", "shard"), ["run", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot"))
