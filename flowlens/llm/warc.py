"""WARC archives of web pages with a two-level capture index.

Tasks write one archive each, a gzip member per record, through the file system that the folder's
address names.  Captures are then sorted by reversed-host URL key into compressed blocks; a sparse
directory holds each block's first key.  A lookup finds its first block by binary search in the
directory and reads on only while blocks start with the wanted key; records are fetched by byte range.

Defined results: a NULL payload is empty; a NULL address has the empty key; pages with the same
address are told apart by their id; repeated rows are written once each; pages that share an id
keep their own payloads; a page without an id is always a response.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import run_folder, stored

MIN_REVISIT_BYTES = 1000
BLOCK_LINES = 1000
FOUND_ROWS = 10_000
FETCH_BYTES = 32 << 20
RECORD_DATE = "2026-01-01T00:00:00Z"


def url_key(url: str | None) -> str:
    """Sortable key with the host reversed: ``https://www.a.org/x?y`` becomes ``org,a)/x?y``."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + query


def record(url: str | None, page: str, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names another record."""
    digest = hashlib.sha1(payload).hexdigest()
    body = b"" if refers_to is not None else payload
    target = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Date", RECORD_DATE),
            ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(body)))]
    if refers_to is not None:
        head.insert(5, ("WARC-Refers-To", f"<urn:page:{refers_to}>"))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + body + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one gzip member."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def revisits(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, digest, refers_to) of payloads of 1000 bytes or more that a page of larger id has too."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    facts = pages.select(key, F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
    facts = stored(pages.sparkSession, facts.where(F.col("n") >= MIN_REVISIT_BYTES), "payloads")
    last = facts.groupBy("digest").agg(F.max(key).alias("refers_to"), F.count("*").alias("copies"))
    return facts.join(last.where("copies > 1"), "digest").where(
        F.col(key) != F.col("refers_to")).select(key, "digest", "refers_to").distinct()


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
          html: str = "html") -> DataFrame:
    """Write the archives; returns captures (url_key, page, file, start, size), stored.

    Every attempt of a task writes a file of its own name, and only captures of attempts that
    succeeded are stored, so a repeated task leaves no half-written record in the result.
    """
    spark = pages.sparkSession
    others = stored(spark, revisits(pages, key, html), "revisits")
    rows = pages.select(F.col(key), F.col(url).alias("url"), F.col(html).alias("html"), F.sha1(
        F.col(html).cast("binary")).alias("digest")).join(others, [key, "digest"], "left").select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("page"), "url", "html",
        F.col("refers_to").cast("string"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                found = []
                for page, address, text, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                    member = record(address, page, (text or "").encode("utf-8"), refers_to)
                    if out is None:
                        system.create_dir(root, recursive=True)
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(member)
                    found.append((url_key(address), page, name, at, len(member)))
                    at += len(member)
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*found)],
                        names=["url_key", "page", "file", "start", "size"])
        finally:
            if out is not None:
                out.close()

    return stored(spark, rows.mapInArrow(
        archive, "url_key string, page string, file string, start long, size long"), "captures")


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write sorted, compressed blocks; returns the files (first_key, file, directory_start).

    A file holds the blocks of one key range, then its directory: first key, start and size of
    every block.  The result has one row for each file.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, out, directory, lines, at = f"{uuid.uuid4().hex}.cdx", None, [], [], 0

        def close_block() -> None:
            nonlocal at, lines
            packed = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            directory.append([lines[0][:2], at, len(packed)])
            out.write(packed)
            at, lines = at + len(packed), []

        for batch in batches:
            for line in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    close_block()
        if out is None:
            return
        if lines:
            close_block()
        out.write(zlib.compress(json.dumps(directory).encode()))
        out.close()
        yield pa.RecordBatch.from_pydict({
            "first": [json.dumps(directory[0][0])], "file": [name], "directory_start": [at]})

    ordered = captures.select("url_key", "page", "file", "start", "size").orderBy("url_key", "page")
    return stored(captures.sparkSession, ordered.mapInArrow(
        blocks, "first string, file string, directory_start long"), "index-files")


def located(found: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                      names=["page", "file", "start", "size"])


def lookup(wanted: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Find captures by (url_key, page): returns (page, file, start, size) of those in the index.

    The list of index files (one row for each sorted partition) is shared with all tasks.
    Wanted keys are sorted, so that a task reads each directory and block once.
    """
    spark = wanted.sparkSession
    index = spark.sparkContext.broadcast(sorted(
        (tuple(json.loads(r["first"])), r["file"], r["directory_start"]) for r in files.collect()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        firsts = [x[0] for x in index.value]
        file_at = block_at = -1
        directory, starts, block, data = [], [], {}, None

        def matches(key: tuple[str, str]) -> Iterator[list]:
            """Captures of ``key`` from the last block that starts before it and from those that
            start with it, in whichever files they are."""
            nonlocal file_at, block_at, directory, starts, block, data
            for at in range(max(bisect_left(firsts, key) - 1, 0), len(firsts)):
                if firsts[at] > key:
                    return
                if at != file_at:
                    _, name, start = index.value[at]
                    data = system.open_input_file(f"{root}/{name}")
                    directory = json.loads(zlib.decompress(data.read_at(data.size() - start, start)))
                    starts = [tuple(x[0]) for x in directory]
                    file_at, block_at = at, -1
                for inside in range(max(bisect_left(starts, key) - 1, 0), len(starts)):
                    if starts[inside] > key:
                        return
                    if inside != block_at:
                        _, start, size = directory[inside]
                        lines = zlib.decompress(data.read_at(size, start)).decode().split("\n")
                        block = {}
                        for line in map(json.loads, lines):
                            block.setdefault((line[0], line[1]), []).append(line[1:])
                        block_at = inside
                    yield from block.get(key, [])

        for batch in batches:
            found = []
            for key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for capture in matches(key):
                    found.append(capture)
                    if len(found) == FOUND_ROWS:
                        yield located(found)
                        found = []
            if found:
                yield located(found)

    ordered = wanted.select("url_key", "page").distinct().repartitionByRange(
        "url_key", "page").sortWithinPartitions("url_key", "page")
    return ordered.mapInArrow(find, "page string, file string, start long, size long")


def fetch(located: DataFrame, folder: str) -> DataFrame:
    """Read records by byte range: (page, record_type, payload_digest, payload_bytes, refers_to,
    payload).

    Ranges of a file are read in order, those of different stretches by different tasks.
    """
    stretch = F.floor(F.col("start") / FETCH_BYTES)
    rows = located.withColumn("stretch", stretch).repartition("file", "stretch")
    rows = rows.sortWithinPartitions("file", "start").select("page", "file", "start", "size")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, data = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                found = []
                for page, file, start, size in zip(*[c.to_pylist() for c in
                                                     whole.slice(at, 200).columns]):
                    if file != name:
                        name, data = file, system.open_input_file(f"{root}/{file}")
                    fields, payload = parse_record(data.read_at(size, start))
                    refers = fields.get("WARC-Refers-To", "")[len("<urn:page:"):-1] or None
                    found.append((page, fields["WARC-Type"],
                                  fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                  len(payload), refers, payload))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (
                        pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(),
                        pa.binary()))],
                    names=["page", "record_type", "payload_digest", "payload_bytes", "refers_to",
                           "payload"])

    return rows.mapInArrow(read, "page string, record_type string, payload_digest string, "
                                 "payload_bytes long, refers_to string, payload binary")


def archive_and_read(pages: DataFrame, key: str = "page_id", url: str = "url",
                     html: str = "html") -> DataFrame:
    """Write all pages, look every capture up by its address and read it back.

    Returns ``key``, payload_bytes, payload_digest, record_type and refers_to for every page; a
    revisit's length is that of the response it names.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "archive")
    captures = write(pages, folder, key, url, html)
    files = build_index(captures, folder)
    read = stored(spark, fetch(lookup(captures, files, folder), folder).drop("payload"), "records")
    kind = pages.schema[key].dataType
    full = read.where("record_type = 'response'").select(
        F.col("page").alias("refers_to"), "payload_digest",
        F.col("payload_bytes").alias("full_bytes")).distinct()
    again = read.where("record_type = 'revisit'").join(full, ["refers_to", "payload_digest"])
    columns = [F.nullif("page", F.lit("")).cast(kind).alias(key), "payload_bytes", "payload_digest",
               "record_type", F.col("refers_to").cast(kind).alias("refers_to")]
    return read.where("record_type = 'response'").select(columns).unionByName(
        again.drop("payload_bytes").withColumnRenamed("full_bytes", "payload_bytes").select(columns))
