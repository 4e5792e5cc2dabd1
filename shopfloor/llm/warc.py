"""Writing pages as WARC archives, the same bytes on every run, and reading them back.

Records are sorted by a key that is spread evenly by construction, so ranges of it make
equal shards without sampling and any run cuts them alike. Each shard is one task, which
streams its records into gzip members and opens a new file when the current one has grown
to the size limit. Equal payloads lie next to each other: the first becomes the response,
the others revisit records without a payload.

Files get their final names only once all of them are complete. Tasks write under names of
their own and report them in a pending manifest, which holds what finished attempts wrote
and nothing else; a second job renames those files, and the final manifest lists them.
Readers go by the manifest, so a stopped or repeated attempt is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.shipping import ship_by_value
from shopfloor.llm.tables import bound_batches, read_pages
from shopfloor.session import new_work_dir

ship_by_value(__name__)

#: Compressed size at which a file is closed.
FILE_BYTES = 64 * 1024 * 1024
#: Payload bytes meant for one shard, and the most shards; beyond that, shards grow.
SHARD_BYTES = 32 * 1024 * 1024
MOST_SHARDS = 20_000
#: Shorter payloads are stored each time: a revisit record would save nothing.
LEAST_SHARED = 1000
#: Payloads that hold more than this part of all pages are spread over all shards. There are
#: at most as many of them, which bounds the table that is sent to every task.
WIDESPREAD = 10_000

MANIFEST = "shard int, number int, file string, records long, bytes long, first_key string, last_key string"
_TEMPORARY = "_temporary"


def _open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder)


def _digest_name(sha1: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()


def _record_id(page_id: int | None, sha1: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1}')}>"


def build_record(page_id, url, size: int, sha1: str, payload: bytes | None, first: tuple | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that refers to ``first``, the
    (page_id,) of the response that holds the same payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block += payload or b""
    headers = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": _record_id(page_id, sha1 + "/revisit" * bool(first)),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="".join(map(chr, range(33, 127)))) if url else None,
        "WARC-Payload-Digest": _digest_name(sha1),
        "WARC-Block-Digest": _digest_name(hashlib.sha1(block).hexdigest()),
        "X-Page-Id": page_id,
    }
    if first:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(first[0], sha1),
            "X-Refers-To-Page-Id": first[0],
        }
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


class _Files:
    """Writes gzip members into files that close once they reach the size limit."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.fs, self.path = _open_folder(folder)
        self.shard, self.limit, self.number, self.out, self.done = shard, limit, 0, None, []

    def add(self, key: str, record: bytes) -> None:
        if self.out is None:
            self.name = f"{_TEMPORARY}/{uuid.uuid4().hex}.warc.gz"
            self.out = self.fs.open_output_stream(f"{self.path}/{self.name}", compression=None)
            self.records, self.size, self.first = 0, 0, key
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(record) + packer.flush()
        self.out.write(member)
        self.records, self.size, self.last = self.records + 1, self.size + len(member), key
        if self.size >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((self.shard, self.number, self.name, self.records, self.size, self.first, self.last))
            self.number, self.out = self.number + 1, None


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def _manifest(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = [field.split()[0] for field in MANIFEST.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) into ``folder``, a new or
    empty shared one, and return the manifest: one row per file.

    The payload is the html in UTF-8, null as empty. Of equal payloads of ``LEAST_SHARED``
    bytes or more the largest page_id is the response (a null id comes last) and the others
    revisit it, repeated rows included. A null url leaves out its header. An empty table
    makes an empty manifest.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumns({"sha1": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    total, volume = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = min(MOST_SHARDS, 1 + volume // SHARD_BYTES)

    widespread = rows.filter(F.col("size") >= LEAST_SHARED).groupBy("sha1").agg(
        F.count(F.lit(1)).alias("copies"), F.max("page_id").alias("first_id")
    )
    widespread = widespread.filter((F.col("copies") > 1) & (F.col("copies") * WIDESPREAD > total)).drop("copies")
    rows = rows.join(F.broadcast(widespread), "sha1", "left")  # at most WIDESPREAD rows
    elsewhere = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    key = F.when(elsewhere, F.sha1(F.concat_ws("/", "sha1", "page_id", "url"))).otherwise(F.col("sha1"))
    rows = rows.select(
        "page_id", "url", "size", "sha1", key.alias("key"),
        F.when(~elsewhere, F.col("payload")).alias("payload"),
        F.when(elsewhere, F.col("first_id")).alias("first_id"),
    )
    shard = F.shiftright(F.conv(F.substring("key", 1, 8), 16, 10).cast("long") * shards, 32).cast("int")
    rows = rows.withColumn("shard", shard).repartitionById(shards, "shard")
    rows = rows.sortWithinPartitions("key", F.desc_nulls_last("page_id"), "url")

    def write(batches):
        files, shared = None, (None, None)  # digest and page_id of the last response that may be shared
        for page_id, url, size, sha1, key, payload, first_id, shard in _rows(
            batches, "page_id", "url", "size", "sha1", "key", "payload", "first_id", "shard"
        ):
            files = files or _Files(folder, shard, file_bytes)
            if payload is None:
                first = (first_id,)
            elif size >= LEAST_SHARED and shared[0] == sha1:
                first = (shared[1],)
            else:
                first, shared = None, (sha1, page_id) if size >= LEAST_SHARED else shared
            files.add(key, build_record(page_id, url, size, sha1, None if first else payload, first, date))
        if files:
            files.close()
            yield _manifest(files.done)

    def name_finally(batches):
        for batch in batches:
            fs, path = _open_folder(folder)
            named = []
            for shard, number, temporary, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                name = f"part-{shard:05d}-{number:05d}.warc.gz"
                if fs.get_file_info(f"{path}/{temporary}").type != pyarrow.fs.FileType.NotFound:
                    fs.move(f"{path}/{temporary}", f"{path}/{name}")
                elif fs.get_file_info(f"{path}/{name}").type == pyarrow.fs.FileType.NotFound:
                    raise FileNotFoundError(f"{folder}/{temporary}")
                named.append((shard, number, name, *rest))
            yield _manifest(named)

    fs, path = _open_folder(folder)
    fs.create_dir(f"{path}/{_TEMPORARY}")
    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/_pending")
    spark.read.schema(MANIFEST).parquet(f"{folder}/_pending").mapInArrow(name_finally, MANIFEST).write.parquet(f"{folder}/manifest")
    fs.delete_dir(f"{path}/{_TEMPORARY}")  # what stopped attempts left
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload) for each
    record of the archives that the manifest lists; payload is null for revisits, and for
    all if ``payloads`` is false. A payload that doesn't fit its digest fails the job."""
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in schema.split(", ")]
    whole = lambda value: int(value) if value is not None else None

    def rows(name: str) -> Iterator[tuple]:
        fs, path = _open_folder(folder)
        with fs.open_input_stream(f"{path}/{name}", compression=None) as file, gzip.GzipFile(fileobj=file) as unpacked:
            for headers, block in parse_records(unpacked):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.lower().partition(b"content-length:")[2].split()[0])
                sha1 = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                response = headers["warc-type"] == "response"
                if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != sha1):
                    raise ValueError(f"{name}: the payload of {headers['warc-record-id']} is damaged")
                yield (
                    whole(headers.get("x-page-id")), headers.get("warc-target-uri"), size, sha1, headers["warc-type"],
                    whole(headers.get("x-refers-to-page-id")), payload if response and payloads else None,
                )

    def read(batches):
        for (name,) in _rows(batches, "file"):
            held, size = [], 0
            for row in rows(name):
                held.append(row)
                size += len(row[-1] or b"")
                if len(held) == 5000 or size > 8 * 1024 * 1024:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, schema)


def run_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, and describe every record as read back."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_pages(spark, tables_dir), folder)
    return read_archives(spark, folder, payloads=False).drop("payload", "url")
