"""Writes web pages to WARC archives and reads them back.

Records are cut into shards along ranges of their ids, from exact byte counts,
so the same pages always give the same files. Tasks write compressed files under
temporary names. A manifest, which Spark commits once, names the files of
the attempts that counted; only these get their final names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.remote import open_random_access, resolve, ship_package_with_tasks
from .store import stored

#: Uncompressed bytes of one shard, and compressed bytes after which a shard's next file begins.
SHARD_BYTES = 32 << 20
ROLL_BYTES = 16 << 20
#: Id ranges whose sizes the driver receives to place the shards' bounds.
ID_RANGES = 16_384
#: Pages carry no time of their own, so records have a fixed one and reruns give equal files.
RECORD_DATE = "1970-01-01T00:00:00Z"

_MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One record as a gzip member of its own; a revisit has the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {revisit} {digest}')}>",
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Page-ID": "" if page_id is None else page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["Refers-To-Page-ID"] = "" if refers_to is None else refers_to
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _ShardFiles:
    """The files one task writes for the shards it gets, rolled by compressed size."""

    def __init__(self, folder: str, roll_bytes: int) -> None:
        self.folder, self.roll_bytes = folder, roll_bytes
        self.shard = self.out = None
        self.done: list[dict] = []

    def add(self, shard: int, record: bytes) -> None:
        if shard != self.shard:
            self.close()
            self.shard, self.part = shard, 0
        elif self.out and self.size >= self.roll_bytes:
            self.close()
        if not self.out:
            name = f"pages-{shard:06d}-{self.part:04d}.warc.gz"
            self.entry = {"file": name, "temporary": f"{name}.{uuid.uuid4().hex}.tmp"}
            filesystem, inner = resolve(f"{self.folder}/{self.entry['temporary']}")
            self.out, self.hash, self.size, self.records = filesystem.open_output_stream(inner), hashlib.sha256(), 0, 0
            self.part += 1
        self.out.write(record)
        self.hash.update(record)
        self.size += len(record)
        self.records += 1

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.done.append(self.entry | {"records": self.records, "bytes": self.size, "sha256": self.hash.hexdigest()})
            self.out = None


def _with_shards(pages: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """``pages`` with ``shard``, numbered along the ids so that shards have about ``shard_bytes``; null ids come first."""
    span = pages.agg(F.min("page_id").alias("low"), F.max("page_id").alias("high")).first()
    low, width = span.low or 0, ((span.high or 0) - (span.low or 0)) // ID_RANGES + 1
    place = F.coalesce(F.floor((F.col("page_id") - low) / width), F.lit(0)).cast("int")
    sizes = {r.place: r.size for r in pages.groupBy(place.alias("place")).agg(F.sum(F.octet_length("payload")).alias("size")).collect()}
    shard_of, total = [], 0
    for p in range(max(sizes, default=0) + 1):
        shard_of.append(total // shard_bytes)
        total += sizes.get(p, 0)
    lookup = F.split(F.lit(",".join(map(str, shard_of))), ",").cast("array<int>")
    return pages.withColumn("shard", F.get(lookup, place)), shard_of[-1] + 1


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    min_revisit_bytes: int = 0, shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES,
) -> DataFrame:
    """Write one record per row into new files in ``folder`` and return their manifest.

    Of rows with equal payloads of at least ``min_revisit_bytes`` the one with the
    smallest id is a response and the others revisit it; rows repeated with that
    id revisit it too. A null page is an empty payload, ids may be null (they sort
    first and only name a response if all equal payloads lack one), an empty table
    gives an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    records = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    records = records.withColumn("sha1", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    copied = records.where(long_enough).groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copied = stored(copied.select("sha1", "first_id", F.lit(True).alias("copied")), "equal-payloads")
    sharded, n_shards = _with_shards(records, shard_bytes)
    ordered = sharded.join(copied, "sha1", "left").repartitionById(n_shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "sha1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, before = _ShardFiles(folder, roll_bytes), None
        for batch in batches:
            for shard, sha1, page, address, body, first, is_copied in zip(*batch.columns):
                page, first, body = page.as_py(), first.as_py(), body.as_py()
                same = (page, sha1.as_py())
                revisit = bool(is_copied.as_py()) and (page != first or same == before)
                files.add(shard.as_py(), _record(page, address.as_py(), body, first, revisit))
                before = same
        files.close()
        yield pa.RecordBatch.from_pylist(files.done, schema=_arrow_manifest())

    ship_package_with_tasks()
    filesystem, inner = resolve(folder)
    filesystem.create_dir(inner, recursive=True)
    columns = ordered.select("shard", "sha1", "page_id", "url", "payload", "first_id", "copied")
    with _small_batches(spark):
        manifest = stored(columns.mapInArrow(write, _MANIFEST), "warc-manifest")
    manifest.repartition(max(1, n_shards), "file").mapInArrow(_publisher(folder), "file string").write.format("noop").mode("overwrite").save()
    listed = manifest.drop("temporary")
    listed.write.parquet(f"{folder}/manifest")
    return spark.read.schema(listed.schema).parquet(f"{folder}/manifest")


def _arrow_manifest() -> pa.Schema:
    return pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])


class _small_batches:
    """While active, Spark hands pages to Python in batches of few rows, so that long pages fit in memory."""

    def __init__(self, spark: SparkSession, rows: int = 200) -> None:
        self.conf, self.rows = spark.conf, rows

    def __enter__(self) -> None:
        self.before = self.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        self.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(self.rows))

    def __exit__(self, *_) -> None:
        self.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", self.before)


def _publisher(folder: str):
    """Gives files their final names; a repeated attempt finds them renamed and goes on."""

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                filesystem, temporary = resolve(f"{folder}/{entry['temporary']}")
                if filesystem.get_file_info(temporary).is_file:
                    filesystem.move(temporary, resolve(f"{folder}/{entry['file']}")[1])
            yield batch.select(["file"])

    return publish


def records_of(stream, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a compressed archive, one record in memory at a time."""
    rest = b""
    while rest or (rest := stream.read(chunk)):
        member, pieces = zlib.decompressobj(31), []
        while not member.eof:
            if not rest and not (rest := stream.read(chunk)):
                raise EOFError("the archive ends inside a record")
            pieces.append(member.decompress(rest))
            rest = member.unused_data
        head, _, body = b"".join(pieces).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, body[:int(fields["Content-Length"])]


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the files in ``manifest``; digests of responses are computed anew and must agree."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_random_access(f"{folder}/{name}") as stream:
                    for fields, block in records_of(stream):
                        rows.append(_row(fields, block, with_payload))
                        held += len(rows[-1]["payload"] or b"") + 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ship_package_with_tasks()
    text, number = pa.string(), pa.int64()
    schema = pa.schema([("page_id", number), ("url", text), ("record_type", text), ("refers_to", number), ("payload_bytes", number), ("payload_digest", text), ("payload", pa.binary())])
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, _RECORDS)


def _row(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name]) if fields.get(name) else None
    return {
        "page_id": number("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": digest,
        "payload": payload if with_payload and not revisit else None,
    }
