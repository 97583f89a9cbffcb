"""Web archives: pages written as WARC files with an index, and read back by byte range.

Each record is a gzip member of its own, so any record can be read alone. While a task
writes its archive it notes the offset, length, URL and digest of every record. Reading
starts from that index: the wanted records are sorted by file and offset, neighbours are
fetched with one read, and each task handles a range of files.

A payload that several pages share is stored once. The page with the largest id holds it,
the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import math
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.text import stored
from portolan.sources.workspace import new_run_folder

#: Payloads below this size are stored with every page, in bytes.
SHARED_FROM = 1000
#: Records this close together are fetched by one read, up to the second size, in bytes.
GAP, READ = 64 * 1024, 8 * 1024 * 1024
#: Archive bytes that one task reads.
TASK_BYTES = 16 * 1024 * 1024
INDEX_SCHEMA = "page_id long, url string, payload_digest string, record_type string, refers_to long, file string, offset long, length long"
INDEX_ROWS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
])
RECORD_SCHEMA = "page_id long, url string, payload_digest string, record_type string, refers_to long, payload binary"
RECORD_ROWS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload", pa.binary()),
])
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_types(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, payload_digest, record_type and refers_to for each page.

    A null html is an empty payload. Rows that repeat the largest page id of a payload are all
    responses. A page without an id never holds a payload for others, but revisits that of a
    page with one.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload"))
    shared = stored(
        rows.where(F.octet_length("payload") >= SHARED_FROM)
        .groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.min("page_id").alias("least"), F.count_if(F.col("page_id").isNull()).alias("unnamed"))
        .where("least < holder or (unnamed > 0 and holder is not null)").select(F.col("payload_digest").alias("digest"), "holder"),
        "shared-payloads",
    )
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    return rows.join(shared, F.col("payload_digest") == F.col("digest"), "left").select(
        "page_id", "url", "payload", "payload_digest", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("holder")).alias("refers_to"),
    )


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record as a gzip member."""
    revisit = row["record_type"] == "revisit"
    block = HTTP if revisit else HTTP + row["payload"]
    url = (row["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Date: {date}",
        *([] if row["url"] is None else [f"WARC-Target-URI: {url}"]),
        "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        *([f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(member: bytes) -> dict:
    """The fields of one record; a revisit has no payload of its own."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: None if fields.get(name, "<urn:page:None>") == "<urn:page:None>" else int(fields[name][10:-1])
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        "payload": None if revisit else rest[len(HTTP) : int(fields["Content-Length"])],
    }


def write_archives(pages: DataFrame) -> DataFrame:
    """Writes all pages to archives in a new shared folder and returns their stored index.

    Every attempt of a task writes a file of its own name, and the index lists the files of
    successful attempts only, so lost executors do no harm.
    """
    folder = new_run_folder(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{path}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        offset, out = 0, None
        for batch in batches:
            out = out or files.open_output_stream(name, compression=None)
            index = []
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                member = record_bytes(row, date)
                out.write(member)
                del row["payload"]
                index.append(row | {"file": name.removeprefix(f"{path}/"), "offset": offset, "length": len(member)})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(index, schema=INDEX_ROWS)
        if out:
            out.close()

    index = stored(record_types(pages).mapInArrow(write, INDEX_SCHEMA), "warc-index")
    return index.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, with their payloads; null for revisits."""
    tasks = math.ceil((index.agg(F.sum("length")).first()[0] or 1) / TASK_BYTES)
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        """Neighbouring records of one file that one read can fetch."""
        file, run = None, []
        for batch in batches:
            for name, offset, length in zip(*[batch.column(c).to_pylist() for c in ("file", "offset", "length")], strict=True):
                if run and (name != file or offset - sum(run[-1]) > GAP or offset + length - run[0][0] > READ):
                    yield file, run
                    run = []
                file = name
                run.append((offset, length))
        if run:
            yield file, run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, source = None, None
        for name, run in runs(batches):
            if name != file:
                files, path = fs.FileSystem.from_uri(name)
                file, source = name, files.open_input_file(path)
            source.seek(run[0][0])
            data = memoryview(source.read(sum(run[-1]) - run[0][0]))
            found = [parse_record(data[offset - run[0][0] :][:length]) for offset, length in run]
            yield pa.RecordBatch.from_pylist(found, schema=RECORD_ROWS)

    return ordered.mapInArrow(read, RECORD_SCHEMA)


def payload_report(index: DataFrame) -> DataFrame:
    """Size and SHA-1 of each page's full payload, as read from the archives.

    A revisit gets the figures of the record that it refers to, or nulls if the archives no longer
    hold that payload.
    """
    read = stored(
        read_records(index).select(
            "page_id", "payload_digest", "record_type", "refers_to",
            F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("found"),
        ),
        "warc-payloads",
    )
    held = read.where("record_type = 'response'").select(F.col("page_id").alias("holder"), "payload_bytes", F.col("found").alias("payload_digest")).distinct()
    needed = read.where("record_type = 'revisit'").select("refers_to", "payload_digest").distinct()
    held = stored(held.join(needed, (held["holder"] == needed["refers_to"]) & (held["payload_digest"] == needed["payload_digest"]), "left_semi"), "warc-held")
    revisits = read.where("record_type = 'revisit'").select("page_id", "refers_to", F.col("payload_digest").alias("digest"))
    return read.where("record_type = 'response'").select("page_id", "payload_bytes", F.col("found").alias("payload_digest"), "record_type", "refers_to").unionByName(
        revisits.join(held, (F.col("refers_to") == F.col("holder")) & (F.col("digest") == F.col("payload_digest")), "left")
        .select("page_id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), "refers_to")
    )
