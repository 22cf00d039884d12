"""Web archives: WARC files with an index that finds a page by its address.

Each page is a compressed record of its own.  A page whose payload another one already
has is written as a revisit that refers to it.

The capture index has two levels.  Captures are sorted by address, host names reversed so
that a site's pages lie together, and written as compressed blocks.  A sparse directory
beside each index file holds the first key and the place of every block.  A search finds
the index file, then the block, by binary search, reads that block alone, and then only the
records' own byte ranges from the archives.

Tasks write files with new names under a folder that all executors share.  What a lost or
repeated task wrote is never read, since only the files of finished tasks are listed.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starload.llm.hot_keys import join_counted
from starload.session import checkpoint_root, scratch_folder

# Bytes after which a new archive file begins, and captures in one index block.
FILE_BYTES = 1 << 30
BLOCK_CAPTURES = 3000
# Records at most so many bytes apart are read in one go of at most so many bytes.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23
# Bytes of an archive file whose records one task reads together.
PART_BYTES = 1 << 26

TEXT, NUMBER = pa.string(), pa.int64()
INDEX_FILES = pa.schema({"index_file": TEXT, "site_key": TEXT, "page_id": NUMBER})
CAPTURES = pa.schema({"site_key": TEXT, "page_id": NUMBER, "file": TEXT, "start": NUMBER, "length": NUMBER})
RECORDS = pa.schema(
    {"page_id": NUMBER, "record_type": TEXT, "refers_to": NUMBER, "payload_bytes": NUMBER, "payload_digest": TEXT, "payload": pa.binary()}
)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def site_key(url: str | None) -> str:
    """An address in the order of the index: com,example,blog)/path?query, without scheme and fragment."""
    text = "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in (url or "").strip())
    try:
        parts = urlsplit(text)
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:
        return text
    if not host:
        return text
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/") + query


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder.removeprefix('file:')}")


# -- writing ----------------------------------------------------------------------------


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """A compressed WARC record."""
    lines = {"WARC-Type": kind, **headers, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit with the HTTP headers only if it refers to another page."""
    name = lambda i: f"<urn:x-page:{'' if i is None else i}>"
    headers = {
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
        "WARC-Payload-Digest": "sha1:" + base32(hashlib.sha1(payload).digest()),
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        return record("response", headers | {"Content-Type": "application/http;msgtype=response"}, http + payload)
    headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": name(refers_to), "Content-Type": "application/http;msgtype=response"}
    return record("revisit", headers, http)


def duplicate_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id and refers_to, the largest page_id with the same payload, for every page that another one repeats.

    A payload of under `least_bytes` bytes is nobody's duplicate, nor is that of a page without an id.
    """
    digests = pages.where((F.length("payload") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", F.sha1("payload").alias("digest"))
    shared = digests.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("refers_to")).where("n > 1").checkpoint()
    found = join_counted(digests, shared, "digest").where("page_id < refers_to")
    return found.select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes (page_id, url, payload, refers_to) rows as archive files; returns their captures."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page in zip(*batch.columns):
                page_id, url, payload, refers_to = (v.as_py() for v in page)
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                    info = {"WARC-Record-ID": uuid.uuid4().urn.join("<>"), "WARC-Date": date, "Content-Type": "application/warc-fields"}
                    at += out.write(record("warcinfo", info, b"format: WARC File Format 1.1\r\n"))
                written = out.write(page_record(page_id, url, payload, refers_to, date))
                rows.append((site_key(url), page_id, name, at, written))
                at += written
            yield batch_of(rows, CAPTURES)
        if out is not None:
            out.close()

    return pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, from_arrow_schema(CAPTURES))


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Writes the captures as sorted index files with their directories; returns each file's name and first key."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, at, directory, waiting = uuid.uuid4().hex, 0, [], []
        out = None

        def end_block() -> None:
            nonlocal at, out
            if out is None:
                out = store.open_output_stream(f"{path}/{name}.cdx.gz", compression=None)
            packer = zlib.compressobj(wbits=31)
            written = out.write(packer.compress("\n".join(waiting).encode()) + packer.flush())
            directory.append("\t".join([*waiting[0].split("\t")[:2], str(at), str(written)]))
            at += written
            waiting.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.append("\t".join("" if v is None else str(v) for v in row))
                if len(waiting) == BLOCK_CAPTURES:
                    end_block()
        if waiting:
            end_block()
        if out is not None:
            out.close()
            with store.open_output_stream(f"{path}/{name}.idx") as listed:
                listed.write("\n".join(directory).encode())
            yield batch_of([(name, *key_of(directory[0]))], INDEX_FILES)

    ordered = captures.select(*CAPTURES.names).repartitionByRange("site_key", "page_id")
    return ordered.sortWithinPartitions("site_key", "page_id").mapInArrow(write, from_arrow_schema(INDEX_FILES))


def archive_pages(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", text: str = "html", least_bytes: int = 0, date: str | None = None
) -> None:
    """Writes every page as a WARC record under `folder`, a new one that all executors share, with its index.

    The payload is the text in UTF-8, a null being empty.  Of pages with equal payloads of
    `least_bytes` or more, the one with the largest key holds the payload and the others
    are revisits that refer to it.  Rows that repeat that largest key hold it too.
    """
    checkpoint_root(pages.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(text), F.lit("")).cast("binary")
    named = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    store, path = open_folder(folder)
    store.create_dir(path)
    marked = named.join(duplicate_pages(named, least_bytes), "page_id", "left")
    write_archives(marked, folder, date).write.parquet(f"{folder}/captures")
    write_index(pages.sparkSession.read.parquet(f"{folder}/captures"), folder).write.parquet(f"{folder}/index_files")


# -- reading ----------------------------------------------------------------------------


def key_of(line: str) -> tuple[str, int | None]:
    """An index line's address and page."""
    address, page_id = line.split("\t", 2)[:2]
    return address, int(page_id) if page_id else None


def order_of(address: str, page_id: int | None) -> tuple:
    """Sorts as the index does: by the address's bytes, then by page, missing ones first."""
    return address.encode(), page_id is not None, page_id or 0


def find_captures(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The captures of the wanted (url, page_id) rows; several if a page was archived several times."""
    files = sorted((order_of(r.site_key, r.page_id), r.index_file) for r in spark.read.parquet(f"{folder}/index_files").collect())
    firsts, names = [f[0] for f in files], [f[1] for f in files]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal keys may run on from one index file to the next, so a key can need several."""
        for batch in batches:
            rows = []
            for url, page_id in zip(*(c.to_pylist() for c in batch.columns)):
                address = site_key(url)
                order = order_of(address, page_id)
                rows += [(names[i], address, page_id) for i in range(max(bisect_left(firsts, order) - 1, 0), bisect_right(firsts, order))]
            yield batch_of(rows, INDEX_FILES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        opened, places, starts, source = None, [], [], None
        loaded, lines, orders = None, [], []
        for batch in batches:
            rows = []
            for index, address, page_id in zip(*(c.to_pylist() for c in batch.columns)):
                if index != opened:
                    opened, loaded = index, None
                    with store.open_input_stream(f"{path}/{index}.idx") as listed:
                        directory = listed.read().decode().split("\n")
                    starts = [order_of(*key_of(line)) for line in directory]
                    places = [tuple(map(int, line.split("\t")[2:])) for line in directory]
                    source = store.open_input_file(f"{path}/{index}.cdx.gz")
                order = order_of(address, page_id)
                for block in range(max(bisect_left(starts, order) - 1, 0), bisect_right(starts, order)):
                    if block != loaded:
                        loaded = block
                        source.seek(places[block][0])
                        lines = zlib.decompress(source.read(places[block][1]), wbits=31).decode().split("\n")
                        orders = [order_of(*key_of(line)) for line in lines]
                    for i in range(bisect_left(orders, order), bisect_right(orders, order)):
                        _, _, file, start, length = lines[i].split("\t")
                        rows.append((address, page_id, file, int(start), int(length)))
            yield batch_of(rows, CAPTURES)

    routed = wanted.select("url", "page_id").distinct().mapInArrow(route, from_arrow_schema(INDEX_FILES))
    ordered = routed.distinct().repartition("index_file").sortWithinPartitions("index_file", "site_key", "page_id")
    return ordered.mapInArrow(search, from_arrow_schema(CAPTURES))


def parse_record(packed: bytes) -> tuple:
    """The values of RECORDS for one page record; a revisit has no payload of its own."""
    data = zlib.decompress(packed, wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(v) for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")) if k.lower() == b"content-length")
    number = lambda name: int(text) if (text := headers.get(name, "").removeprefix("<urn:x-page:").rstrip(">")) else None
    stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = headers["WARC-Type"]
    if kind == "response" and (len(payload) != size or base32(hashlib.sha1(payload).digest()) != stated):
        raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
    return number("WARC-Record-ID"), kind, number("WARC-Refers-To"), size, stated, payload if kind == "response" else None


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The archived records of some captures, each checked against its digest; without their payloads if so asked."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        opened, source = None, None
        for batch in batches:
            ranges = list(zip(*(c.to_pylist() for c in batch.columns)))
            i = 0
            while i < len(ranges):
                file, first, length = ranges[i]
                j, end = i + 1, first + length
                while j < len(ranges) and ranges[j][0] == file and ranges[j][1] <= end + GAP_BYTES and ranges[j][1] + ranges[j][2] <= first + READ_BYTES:
                    end = max(end, ranges[j][1] + ranges[j][2])
                    j += 1
                if file != opened:
                    opened, source = file, store.open_input_file(f"{path}/{file}")
                source.seek(first)
                data = memoryview(source.read(end - first))
                rows = [parse_record(data[s - first : s - first + n]) for _, s, n in ranges[i:j]]
                yield batch_of(rows if payloads else [(*r[:-1], None) for r in rows], RECORDS)
                i = j

    placed = captures.select("file", "start", "length").repartition("file", F.floor(F.col("start") / PART_BYTES))
    return placed.sortWithinPartitions("file", "start").mapInArrow(read, from_arrow_schema(RECORDS))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page of a folder's pages table, then finds each by its address and reads it back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archive = scratch_folder(spark, "archive")
    archive_pages(pages, archive)
    found = read_records(find_captures(spark, archive, pages), archive, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
