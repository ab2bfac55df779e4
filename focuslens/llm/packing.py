"""Packing of tokenised documents into sequences of fixed length.

Best fit works in a tree: groups of pieces are packed on their own, largest
first, each into the fullest sequence that still holds it. Sequences that are
nearly full are done. The others become items of fewer groups and are packed
again, until one group is left or merging no longer helps.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens.llm.text_encoder import shared_encoder
from focuslens.session import written

# Items packed by one task, and the free tokens that count as nearly full.
GROUP = 50_000
NEARLY = 4


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, doc_tokens) of every document's ids, closed
    by ``end_id``. Documents longer than ``length`` are cut into pieces of just
    that length; what remains is the first piece."""
    def cut(batches):
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids, offsets = encoder.encode([x or "" for x in part.column("text").to_pylist()])
                ids, offsets = np.insert(ids, offsets[1:], end_id).astype("<u4"), offsets + np.arange(len(offsets))
                rows = []
                for name, first, last in zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(),
                                             offsets[1:].tolist(), strict=True):
                    starts = [first, *range(first + ((last - first) % length or length), last, length), last]
                    rows += [(name, i, a - first, b - a, zlib.crc32(ids[a:b].tobytes()), last - first)
                             for i, (a, b) in enumerate(zip(starts, starts[1:], strict=False))]
                kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, doc_tokens long")


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For items in descending order of size: the first item of the sequence
    that each one joins, and its place there."""
    room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set while a sequence has r free tokens
    heads, places = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    for item, size in enumerate(sizes.tolist()):
        fits = rooms >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            heads[item] = head = room[free].pop()
            places[item] = length - free
            if not room[free]:
                rooms ^= 1 << free
        else:
            head, free = item, length
        if free > size:
            room[free - size].append(head)
            rooms |= 1 << (free - size)
    return heads, places


def _packed(table: pa.Table, length: int) -> pa.Table:
    """Merge the sequences of a group; their pieces move along."""
    names, owner = np.unique(table.column("sequence_id").to_numpy(), return_inverse=True)
    fill = np.bincount(owner, table.column("length").to_numpy()).astype(np.int64)
    order = np.argsort(-fill, kind="stable")
    heads, places = best_fit(fill[order], length)
    head, place = np.empty_like(heads), np.empty_like(places)
    head[order], place[order] = order[heads], places
    total = np.bincount(head, fill, len(names)).astype(np.int64)
    columns = {"sequence_id": names[head][owner], "offset": table.column("offset").to_numpy() + place[owner],
               "fill": total[head][owner]}
    return pa.table({c: pa.array(columns[c]) if c in columns else table.column(c) for c in table.column_names})


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Every row is placed once, whatever its doc_id; repeated rows are separate
    pieces. Ties in size go by the order of the rows as written. An empty table
    gives an empty result.
    """
    rows = written(pieces, "pieces").withColumn("sequence_id", F.monotonically_increasing_id())
    rows = written(rows.withColumn("offset", F.lit(0).cast("long")).withColumn("fill", F.col("length")), "pieces")
    done, before = [], None
    while True:
        is_full = F.col("fill") >= length - NEARLY
        done.append(rows.where(is_full))
        rows = rows.where(~is_full)
        left = rows.agg(F.count_distinct("sequence_id")).first()[0]
        if not left or before is not None and (groups == 1 or left > 0.95 * before):
            break
        groups, before = -(-left // GROUP), left
        group = F.pmod(F.xxhash64("sequence_id", F.lit(left)), F.lit(groups))
        rows = written(rows.groupBy(group.alias("group")).applyInArrow(lambda table: _packed(table, length), rows.schema),
                       "packed")
    for part in done:
        rows = rows.unionByName(part)
    return rows.drop("fill")
