"""Token-id files of patched frame-of-reference blocks.

A file holds the ids of consecutive documents in blocks of 8,192. A block
subtracts its least id, packs the differences at the width that covers 95 % of
them, and lists the high bits of the others as exceptions. The footer indexes
the start of every block and the length of every document, so a reader can
seek to any document.

    file   = magic, blocks, index, trailer
    block  = least id u32, ids u32, exceptions u32, width u8, packed low bits,
             exception places u16[], exception high bits u32[]
    index  = block starts u64[], then doc_id i64[], then document lengths u64[]
    trailer = index start u64, blocks u64, documents u64, magic

All numbers are little-endian. A null doc_id is stored as the least 64-bit
integer.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from focuslens.llm.storage import new_file, open_file
from focuslens.llm.text_encoder import shared_encoder
from focuslens.session import scratch_dir, written

MAGIC = b"PFORIDS1"
BLOCK = 8192
COVERED = 0.95
HEAD = struct.Struct("<IIIB")
TRAILER = struct.Struct("<QQQ8s")
NO_ID = -(2**63)


def pack_block(ids: np.ndarray) -> bytes:
    """Encode up to 8,192 ids."""
    least = int(ids.min())
    rest = ids - np.uint32(least)
    width = int(np.quantile(rest, COVERED, method="higher")).bit_length()
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    places = np.flatnonzero(high)
    kind, bits = (">u2", 16) if width <= 16 else (">u4", 32)
    low = (rest & np.uint32((1 << width) - 1)).astype(kind).view(np.uint8)
    packed = np.packbits(np.unpackbits(low).reshape(-1, bits)[:, bits - width:])
    return b"".join((HEAD.pack(least, len(ids), len(places), width), packed.tobytes(),
                     places.astype("<u2").tobytes(), high[places].astype("<u4").tobytes()))


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of a block."""
    least, n, exceptions, width = HEAD.unpack_from(data)
    at, size = HEAD.size, (n * width + 7) // 8
    kind, bits = (">u2", 16) if width <= 16 else (">u4", 32)
    low = np.zeros((n, bits), np.uint8)
    low[:, bits - width:] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width).reshape(n, width)
    ids = np.packbits(low).view(kind).astype(np.uint32)
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    ids[places] |= np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(least)


def write_file(uri: str, documents: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[int, int]:
    """Write (doc_ids, lengths, ids) groups as one file; returns its numbers of documents and ids."""
    starts, names, lengths, left = [], [], [], np.zeros(0, np.uint32)
    with new_file(uri) as out:
        out.write(MAGIC)
        at = len(MAGIC)

        def put(ids):
            nonlocal at
            starts.append(at)
            at += out.write(pack_block(ids)) or 0
            at = out.tell()

        for doc_ids, sizes, ids in documents:
            names.append(doc_ids)
            lengths.append(sizes)
            left = np.concatenate((left, ids))
            whole = len(left) - len(left) % BLOCK
            for start in range(0, whole, BLOCK):
                put(left[start:start + BLOCK])
            left = left[whole:]
        if len(left):
            put(left)
        names, lengths = np.concatenate(names), np.concatenate(lengths)
        out.write(np.array(starts, "<u8").tobytes() + names.astype("<i8").tobytes() + lengths.astype("<u8").tobytes())
        out.write(TRAILER.pack(at, len(starts), len(names), MAGIC))
    return len(names), int(lengths.sum())


def read_file(uri: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of every document of a file, holding a few blocks at a time."""
    with open_file(uri) as source:
        size = source.size()
        source.seek(size - TRAILER.size)
        index, blocks, documents, magic = TRAILER.unpack(source.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token-id file")
        source.seek(index)
        starts = np.append(np.frombuffer(source.read(8 * blocks), "<u8"), index).tolist()
        names = np.frombuffer(source.read(8 * documents), "<i8").tolist()
        lengths = np.frombuffer(source.read(8 * documents), "<u8").tolist()
        source.seek(len(MAGIC))
        held, at, block = np.zeros(0, np.uint32), 0, 0
        for name, length in zip(names, lengths, strict=True):
            parts = [held[at:at + length]]
            have = len(parts[0])
            at += have
            while have < length:
                held = unpack_block(source.read(starts[block + 1] - starts[block]))
                block += 1
                at = min(length - have, len(held))
                parts.append(held[:at])
                have += at
            yield None if name == NO_ID else name, parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encode every text and write the ids, each document closed by ``end_id``,
    to files in ascending doc_id order. Returns one row per file: part, path,
    documents, ids, start (ids in all files before it).

    A null text counts as empty and has the end id alone. A null doc_id comes
    first. Repeated rows are written as often as they occur. Other columns are
    not read. An empty table gives no files.
    """
    folder = folder or scratch_dir(docs.sparkSession, "token-files")

    def write(batches):
        encoder = shared_encoder(tokenizer)

        def encoded():
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    ids, offsets = encoder.encode([x or "" for x in part.column("text").to_pylist()])
                    yield (part.column("doc_id").fill_null(NO_ID).to_numpy(), np.diff(offsets) + 1,
                           np.insert(ids, offsets[1:], end_id).astype(np.uint32))

        groups = encoded()
        first = next(groups, None)
        if first is not None:
            number = TaskContext.get().partitionId()
            path = f"{folder}/part-{number:05d}.ids"

            def all_groups():
                yield first
                yield from groups

            documents, ids = write_file(path, all_groups())
            yield pa.RecordBatch.from_pylist([{"part": number, "path": path, "documents": documents, "ids": ids}])

    files = written(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                    .mapInArrow(write, "part long, path string, documents long, ids long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _read(files: DataFrame, rows, schema: str) -> DataFrame:
    def read(batches):
        for batch in batches:
            for file in batch.to_pylist():
                yield from rows(file)

    return files.repartition(max(1, files.count()), "part").mapInArrow(read, schema)


def read_tokens(files: DataFrame) -> DataFrame:
    """(doc_id, ids) of every document in the files."""
    def rows(file):
        for doc_id, ids in read_file(file["path"]):
            yield pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), pa.array([ids.astype(np.int32)])],
                                             ["doc_id", "ids"])

    return _read(files, rows, "doc_id long, ids array<int>")


def token_digests(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files."""
    def rows(file):
        start, found = file["start"], []
        for doc_id, ids in read_file(file["path"]):
            found.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            start += len(ids)
            if len(found) == 10_000:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    def _batch(found):
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)],
                                          ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _read(files, rows, "doc_id long, start long, n_tokens long, ids_crc32 long")
