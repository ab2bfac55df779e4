"""Web archives (WARC 1.1, one gzip member per record) of crawled pages.

Payloads travel as chunk rows of at most a mebibyte, so a task holds one chunk
of an oversized record at a time, when writing and when reading. Digests are
carried from chunk to chunk.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslens.llm.storage import new_file, open_file
from focuslens.session import scratch_dir, written

CHUNK = 1 << 20
SMALLEST_SHARED = 100
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_chunks(pages: DataFrame) -> DataFrame:
    """One row per page and chunk: page_id, url, payload_bytes, payload_digest,
    refers_to, chunk_no, chunk.

    A null html is an empty payload. Of pages with equal payloads of at least
    100 bytes, the one with the smallest page_id carries the payload; the others
    name it in ``refers_to`` and have a single empty chunk. A page without a
    page_id never carries for others, and repeated rows of the carrying page all
    carry it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)})
    firsts = (rows.where((F.col("payload_bytes") >= SMALLEST_SHARED) & F.col("page_id").isNotNull())
              .groupBy("payload_digest").agg(F.min("page_id").alias("carrier")))
    rows = rows.join(firsts, "payload_digest", "left")
    revisit = F.col("carrier").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("carrier"))
    rows = rows.withColumn("refers_to", F.when(revisit, F.col("carrier")))
    last = F.when(revisit, F.lit(0)).otherwise(F.greatest(F.lit(0), F.ceil(F.col("payload_bytes") / CHUNK) - 1)).cast("int")
    chunk = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk_no") * CHUNK + 1, F.lit(CHUNK)))
    return (rows.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last)))
            .select("page_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk_no", chunk.alias("chunk")))


def _heads(row: dict, date: str) -> bytes:
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n")
    shared = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if shared else "response", "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if shared else row["payload_bytes"]),
    }
    if row["url"]:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
    if shared:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": IDENTICAL}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every page as a record and return one row per archive: path, records."""
    folder = folder or scratch_dir(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        rows = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
        row = next(rows, None)
        if row is None:
            return
        path, records = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0
        with new_file(path) as out:
            while row is not None:
                packer, digest, head = zlib.compressobj(3, wbits=31), hashlib.sha256(), row
                out.write(packer.compress(_heads(row, date)))
                while True:
                    if row["chunk"]:
                        digest.update(row["chunk"])
                        out.write(packer.compress(row["chunk"]))
                    row = next(rows, None)
                    if row is None or row["chunk_no"] == 0:
                        break
                if head["refers_to"] is None and digest.hexdigest() != head["payload_digest"]:
                    raise ValueError(f"the chunks of page {head['page_id']} don't make up its payload")
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                records += 1
        yield pa.RecordBatch.from_pylist([{"path": path, "records": records}])

    return written(record_chunks(pages).mapInArrow(write, "path string, records long"), "archive-list")


def read_archive(uri: str) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(fields, chunk number, chunk) of every record; the fields are those of
    the record and, in lower case, of its HTTP head."""
    with open_file(uri) as source, gzip.GzipFile(fileobj=source) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{uri}: a record should start at {version[:20]!r}")
            fields, left = {}, None
            while (line := lines.readline()) != b"\r\n":
                name, _, value = line.decode().partition(":")
                fields[name] = value.strip()
            left = int(fields["Content-Length"])
            while line := lines.readline():
                left -= len(line)
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
                if line == b"\r\n":
                    break
            number = 0
            while left or not number:
                chunk = lines.read(min(left, CHUNK))
                if len(chunk) < min(left, 1):
                    raise ValueError(f"{uri} ends within a record")
                left -= len(chunk)
                yield fields, number, chunk
                number += 1
            lines.read(4)


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_chunks(archives: DataFrame) -> DataFrame:
    """(page_id, record_type, refers_to, chunk_no, chunk) of all records."""
    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for fields, number, chunk in read_archive(path):
                    yield pa.RecordBatch.from_pylist([{
                        "page_id": _page(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
                        "refers_to": _page(fields.get("WARC-Refers-To")), "chunk_no": number, "chunk": chunk}],
                        pa.schema({"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(),
                                   "chunk_no": pa.int32(), "chunk": pa.binary()}))

    return archives.repartition(max(1, archives.count()), "path").mapInArrow(
        read, "page_id long, record_type string, refers_to long, chunk_no int, chunk binary")


def read_records(archives: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of all
    records. Sizes and digests of responses are taken from the payload as read,
    those of revisits from their heads."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for fields, number, chunk in read_archive(path):
                    if number == 0:
                        size, digest = 0, hashlib.sha256()
                        rows.append(None)
                    size += len(chunk)
                    digest.update(chunk)
                    revisit = fields["WARC-Type"] == "revisit"
                    rows[-1] = (_page(fields["WARC-Record-ID"]), int(fields["content-length"]) if revisit else size,
                                fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else digest.hexdigest(),
                                fields["WARC-Type"], _page(fields.get("WARC-Refers-To")))
                if rows:
                    yield batch_of(rows)

    return archives.repartition(max(1, archives.count()), "path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
