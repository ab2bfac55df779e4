"""Near-duplicate documents by fast similarity sketching.

Every document is the set of its distinct five-word shingles. A sketch of 128
coordinates is filled in rounds: round i throws each shingle into one hashed
bin, a bin keeps the least value of the first round that reached it, and the
last 128 rounds aim every shingle at one bin each, so that no coordinate stays
empty even for a single shingle. Equal coordinates estimate the Jaccard
similarity, with the concentration of independent trials.

Documents that share a band of four coordinates are candidates; every link is
confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens.llm.blocks import blocks
from focuslens.llm.components import components
from focuslens.llm.hashing import mix, shingle_sets
from focuslens.session import written

COORDINATES = 128
BAND = 4
# Of documents at similarity 0.75, fewer than one pair in a million has so few equal coordinates.
LEAST_EQUAL = 70
# 64-bit words of the bit map that picks the texts to be confirmed (8 MB).
MAP_WORDS = 1 << 20
_SEEDS = np.random.default_rng(31).integers(0, 2**64, 2 * COORDINATES, np.uint64)
_EMPTY = np.uint64(2**64 - 1)
_LOW = np.uint64(2**56 - 1)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit coordinates for each non-empty set of hashes."""
    if not sets:
        return np.zeros((0, COORDINATES), np.int16)
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bins = np.full((len(sets), COORDINATES), _EMPTY)
    flat = bins.reshape(-1)
    for turn, seed in enumerate(_SEEDS):
        thrown = mix(items ^ seed)
        if turn < COORDINATES:
            place = (thrown >> np.uint64(57)).astype(np.int64)
        else:
            place = turn - COORDINATES
        np.minimum.at(flat, owner * COORDINATES + place, (np.uint64(turn) << np.uint64(56)) | (thrown & _LOW))
        left = (bins == _EMPTY).any(axis=1)[owner]
        if not left.any():
            break
        items, owner = items[left], owner[left]
    return (mix(bins) >> np.uint64(48)).astype(np.uint16).view(np.int16)


def _sketched(batches):
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.slice(start, 512)
            sets = shingle_sets(part.column("text"))
            some = [s for s in sets if len(s)]
            rows = sketches(some)
            has = np.array([len(s) > 0 for s in sets])
            keys = np.zeros((2, len(sets)), np.uint64)
            keys[0, has] = [mix(s).sum(dtype=np.uint64) for s in some]
            keys[1, has] = [np.bitwise_xor.reduce(mix(s + np.uint64(1))) for s in some]
            offsets = np.concatenate(([0], np.cumsum(has * COORDINATES))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))],
                ["doc_id", "n_shingles", "set_key", "set_check", "sketch"])


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which the hash of each doc_id is set."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MAP_WORDS))
    words = ids.select(F.floor(place / 64).cast("int").alias("word"), (place % 64).cast("int").alias("bit")) \
        .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    bits = np.zeros(MAP_WORDS, np.int64)
    bits[words["word"]] = words["bits"]
    return bits


def _shingled(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids`` and the few others whose
    ids collide in the bit map. Texts are picked where they are read; they
    never move. The map only saves work: a full one would pick every text."""
    bits = docs.sparkSession.sparkContext.broadcast(_marked(ids))

    def with_sets(batches):
        for batch in batches:
            places = batch.column("place").to_numpy(zero_copy_only=False)
            hit = (bits.value[places >> 6] >> (places & 63)) & 1
            batch = batch.filter(pa.array(hit.astype(bool)))
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                sets = shingle_sets(part.column("text"))
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                    ["doc_id", "shingles"])

    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MAP_WORDS)).alias("place")
    return written(docs.where("doc_id is not null").select("doc_id", "text", place)
                   .mapInArrow(with_sets, "doc_id long, shingles array<long>"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at least ``percent``
    per cent similarity reach; the row that bears it is ``kept``. A null or
    empty text, or one of white space only, has no shingles and links with
    nothing. Rows without a doc_id link with nothing and stay. Repeated rows
    get equal results. Other columns are not read.

    1. Documents of equal sets stand together as one class, so copies cost one
       sketch row each and never meet in pairs.
    2. Every class is compared with the hub of its band buckets: the one that
       meets most others, as the original of many altered copies does.
    3. Where a bucket then still holds more than one component, the documents
       outside its largest component are compared with all others in it, in
       blocks that yield only links.

    Every two documents of a bucket are thus linked, in one component already,
    or compared, without listing all pairs of a large group.
    """
    docs = docs.select("doc_id", "text")
    table = written(docs.mapInArrow(_sketched, "doc_id long, n_shingles long, set_key long, set_check long, "
                                               "sketch array<short>"), "sketches")
    own = ["set_key", "set_check", "n_shingles"]
    classes = written(table.where("n_shingles > 0 and doc_id is not null").groupBy(*own)
                      .agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = table.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    bands = F.array(*[F.xxhash64(F.lit(i), *[F.col("sketch")[i + j] for j in range(BAND)])
                      for i in range(0, COORDINATES, BAND)])
    placed = firsts.select("doc_id", F.posexplode(bands).alias("band", "bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = written(placed.join(sizes, "bucket"), "buckets")
    sets = _shingled(docs, members.select("doc_id"))

    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    ranked = members.join(met, "doc_id").select("bucket", "doc_id", F.struct("met", -F.col("doc_id")).alias("rank"))
    hubs = ranked.groupBy("bucket").agg(F.max("rank").alias("hub"))
    tried = (ranked.join(hubs, "bucket").groupBy(F.col("doc_id").alias("b")).agg((-F.max("hub")["col2"]).alias("a"))
             .where("a != b"))
    links = written(_confirmed(tried, sets, percent), "confirmed")
    links = links.unionByName(written(_between_components(members, components(links), firsts, sets, percent),
                                      "confirmed"))
    found = components(links)

    ids = table.select("doc_id", *own).join(classes, own, "left")
    ids = ids.join(found, F.col("first_id") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return ids.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def distinct_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, all columns included, without near copies.

    One row of each group stays: that of the smallest doc_id, and of rows that
    repeat it only one. Rows without a doc_id stay.
    """
    columns = ["`" + name.replace("`", "``") + "`" for name in docs.columns]
    groups = near_duplicates(docs, percent).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count("*").alias("rows"))
    dropped = groups.where("not kept").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*columns)
    repeated = groups.where("kept and rows > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*columns).unionByName(once)


def _between_components(members: DataFrame, found: DataFrame, firsts: DataFrame, sets: DataFrame,
                        percent: int) -> DataFrame:
    """Links (a, b) between documents of one bucket but different components.

    A first pass over the sketches alone picks the documents that may have
    such a link; only their shingle sets are then sent to the buckets.
    """
    labelled = members.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "band", "bucket", "n", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = parts.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                        F.count("*").alias("parts")).where("parts > 1").drop("parts")
    rows = written(labelled.join(mixed, "bucket").join(firsts.select("doc_id", "sketch"), "doc_id"), "mixed-buckets")
    near = blocks(rows.withColumn("shingles", F.array().cast("array<long>")), "doc_id").applyInArrow(
        lambda table: _compared(table, None), "a long, b long")
    near = written(near.select(F.col("a").alias("doc_id")).distinct(), "near")
    return blocks(rows.join(near, "doc_id", "left_semi").join(sets, "doc_id"), "doc_id").applyInArrow(
        lambda table: _compared(table, percent), "a long, b long").distinct()


def _compared(table: pa.Table, percent: int | None) -> pa.Table:
    """Compare the documents outside the main component with the others of a
    block. With ``percent``, return the links confirmed on the full sets;
    without, every document that may have one, as both ``a`` and ``b``. A pair
    that shares several bands is compared in the first of them."""
    table = table.combine_chunks()
    ids, component, main, block = (table.column(c).to_numpy() for c in ("doc_id", "component", "main", "block"))
    i, j, band = (table.column(c)[0].as_py() for c in ("i", "j", "band"))
    sketch = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(ids), COORDINATES)
    sets = table.column("shingles").combine_chunks()
    items, sizes = sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy())
    starts = np.concatenate(([0], np.cumsum(sizes)))
    right = np.flatnonzero(block == j)
    found = []
    for x in np.flatnonzero((block == i) & (component != main)):
        others = right[component[right] != component[x]]
        equal = sketch[others] == sketch[x]
        first = equal.reshape(len(others), COORDINATES // BAND, BAND).all(axis=2).argmax(axis=1) == band
        others = others[first & (equal.sum(axis=1) >= LEAST_EQUAL)]
        if percent is not None and len(others):
            own = items[starts[x]:starts[x + 1]]
            shared = np.array([np.isin(items[starts[y]:starts[y + 1]], own, assume_unique=True).sum() for y in others])
            others = others[100 * shared >= percent * (sizes[x] + sizes[others] - shared)]
        found += [(ids[x], ids[y]) for y in others] if percent is not None else [(ids[y],) * 2 for y in (x, *others) if len(others)]
    found = np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})
