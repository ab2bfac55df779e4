"""First-fit-decreasing packing of tokenised documents in randomised groups.

Pieces of full length are sequences of their own. The other piece of each
document goes to a random group, and each group is packed alone, longest piece
first, each into the first sequence with room for it. A tournament tree over the
sequences' free tokens, where every node holds the larger value of its two
children, leads to that sequence from the top.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens.session import written

# Pieces that one task packs, on average.
GROUP = 10_000


def first_fit(sizes: list[int], length: int) -> tuple[list[int], list[int]]:
    """The number of the sequence that each item joins, and its place there."""
    leaves = 1 << (len(sizes) - 1).bit_length() if sizes else 1
    free = [length] * (2 * leaves)  # free[1] is the top, free[i] the better of free[2 * i] and free[2 * i + 1]
    sequences, places = [], []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        sequences.append(node - leaves)
        places.append(length - free[node])
        free[node] -= size
        while node > 1:
            node //= 2
            best = max(free[2 * node], free[2 * node + 1])
            if free[node] == best:
                break
            free[node] = best
    return sequences, places


def _placed(table: pa.Table, length: int) -> pa.Table:
    """Pack one group; a sequence is named after its first piece."""
    names, sizes = table.column("sequence_id").to_numpy(), table.column("length").to_numpy()
    order = np.lexsort((names, -sizes))
    sequences, places = map(np.array, first_fit(sizes[order].tolist(), length))
    opened = np.unique(sequences, return_index=True)[1]
    name, offset = np.empty_like(names), np.empty_like(sizes)
    name[order], offset[order] = names[order][opened[sequences]], places
    new = {"sequence_id": name, "offset": offset}
    return pa.table({c: pa.array(new[c]) if c in new else table.column(c) for c in table.column_names})


def pack_groups(pieces: DataFrame, length: int = 1024, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Every row is placed once, whatever its doc_id; repeated rows are separate
    pieces, and ties in size go by the order of the rows as written. Groups are
    dealt by row, so that no document or length makes one larger than others. An
    empty table gives an empty result.
    """
    rows = written(pieces.withColumn("sequence_id", F.monotonically_increasing_id())
                   .withColumn("offset", F.lit(0).cast("long")), "pieces")
    full = F.col("length") >= length
    groups = max(1, round(rows.where(~full).count() / GROUP))
    group = F.pmod(F.xxhash64("sequence_id", F.lit(seed)), F.lit(groups))
    packed = rows.where(~full).groupBy(group.alias("group")).applyInArrow(lambda table: _placed(table, length), rows.schema)
    return rows.where(full).unionByName(packed)
