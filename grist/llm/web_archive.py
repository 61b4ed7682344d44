"""Web pages as WARC files that come out byte for byte the same in every run.

Pages are put in order of their ids and cut into shards of a fixed number of
records. A shard's records follow each other in files that are closed at a
compressed size. Files appear under their names only when complete, and a
shard counts only with its manifest, which is written last.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm import wordhash
from grist.llm.storage import Folder, new_folder
from grist.operators.joins import broadcast_if_bounded
from grist.operators.ordering import with_positions
from grist.session import cut_lineage

SHARD_RECORDS = 5000
FILE_BYTES = 64_000_000
#: Payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 0
_DATE = "2000-01-01T00:00:00Z"
_LOW = (1 << 62) - 1
#: Bytes handed to a decompressor at once; it copies what follows its record.
_SLICE = 4096
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None, copy: int = 0) -> str:
    """The URN of a page's record: its id, and the number of the copy where a row repeats."""
    page = (page_id or 0) & ((1 << 64) - 1)
    high = page >> 62 | (page_id is None) << 2
    return f"<urn:uuid:{uuid.UUID(int=copy << 80 | 8 << 76 | high << 64 | 2 << 62 | page & _LOW)}>"


def page_of(record: str) -> int | None:
    """The page id that a record's URN holds."""
    value = uuid.UUID(record[10:-1]).int
    page = (value >> 64 & 3) << 62 | value & _LOW
    return None if value >> 66 & 1 else page - (page >> 63 << 64)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(page_id: int | None, copy: int, url: str | None, payload: bytes, original: str | None) -> bytes:
    """One compressed record; ``original`` names the record that holds the payload, if another does."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original else http + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page_id, copy),
        "WARC-Date": _DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        **({"WARC-Refers-To": original, "WARC-Profile": _PROFILE} if original else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a file; ValueError if one doesn't match its digest."""
    at = 0
    while at < len(data):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(data):
                raise ValueError("the last record breaks off")
            parts.append(unpacker.decompress(data[at : at + _SLICE]))
            at = min(at + _SLICE, len(data)) - len(unpacker.unused_data)
        record = b"".join(parts)
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[: int(fields["Content-Length"])]
        if _digest(block) != fields["WARC-Block-Digest"]:
            raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
        yield fields, block


def _plan(pages: DataFrame, shard_records: int, least_revisit_bytes: int) -> DataFrame:
    """Shard of every distinct page, and the page that holds its payload."""
    distinct = pages.select("page_id", "digest", F.octet_length("html").alias("n")).distinct()
    placed = with_positions(distinct, ["page_id", "digest"], name="place", max_groups=1)
    holders = placed.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("pages"))
    holders = holders.where("pages > 1").drop("pages")
    large = F.col("n") >= least_revisit_bytes
    return placed.join(holders, "digest", "left").select(
        F.col("page_id").alias("_page"),
        F.col("digest").alias("_digest"),
        F.floor((F.col("place") - 1) / shard_records).cast("long").alias("shard"),
        F.when(large, F.coalesce("holder", "page_id")).alias("holder"),
        large.alias("large"),
    )


def write_archives(
    pages: DataFrame,
    folder: Folder,
    shard_records: int = SHARD_RECORDS,
    file_bytes: int = FILE_BYTES,
    least_revisit_bytes: int = LEAST_REVISIT_BYTES,
) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and list the shards.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, that of
    the largest id is a response and the others are revisits of it. A null
    html is an empty payload, a null url is about:blank. A row that repeats
    gets a record each time, its first one being the page's own. Other columns
    are ignored.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    plan = broadcast_if_bounded(_plan(rows, shard_records, least_revisit_bytes))
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest"))
    planned = rows.join(plan, same).select("shard", "page_id", "url", "html", "digest", "holder", "large")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, files, parts, size, last, copy = None, [], [], 0, None, 0

        def close_file() -> None:
            nonlocal parts, size
            if parts:
                data = b"".join(parts)
                files.append({"file": f"pages-{shard:06d}-{len(files):04d}.warc.gz", "records": len(parts), "bytes": size, "sha1": hashlib.sha1(data).hexdigest()})
                folder.write(files[-1]["file"], data)
                parts, size = [], 0

        def close_shard() -> pa.RecordBatch:
            nonlocal files
            close_file()
            folder.write(f"manifest-{shard:06d}.json", json.dumps(files).encode())
            done, files = len(files), []
            return pa.RecordBatch.from_pydict({"shard": [shard], "files": [done]})

        for batch in wordhash.in_slices(batches, "html"):
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if shard is not None:
                        yield close_shard()
                    shard, last = row["shard"], None
                page = row["page_id"], row["digest"]
                copy, last = (copy + 1 if page == last else 0), page
                own = not row["large"] or row["holder"] == row["page_id"] and copy == 0
                parts.append(write_record(row["page_id"], copy, row["url"], row["html"].encode(), None if own else record_id(row["holder"])))
                size += len(parts[-1])
                if size >= file_bytes:
                    close_file()
        if shard is not None:
            yield close_shard()

    in_order = planned.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", "url")
    return cut_lineage(in_order.mapInArrow(run, "shard long, files long"))


_READ = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
)


def read_archives(shards: DataFrame, folder: Folder) -> DataFrame:
    """One row per record of the listed shards, from the files that their manifests name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (s for batch in batches for s in batch.column("shard").to_pylist()):
            with folder.open(f"manifest-{shard:06d}.json") as source:
                files = json.loads(source.read())
            for file in files:
                with folder.open(file["file"]) as source:
                    data = source.read()
                if hashlib.sha1(data).hexdigest() != file["sha1"]:
                    raise ValueError(f"{file['file']} isn't the file of its manifest")
                out = []
                for fields, block in read_records(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, original = int(http.rpartition(b" ")[2]), fields.get("WARC-Refers-To")
                    if not original and (len(payload) != size or _digest(payload) != fields["WARC-Payload-Digest"]):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                    out.append((page_of(fields["WARC-Record-ID"]), size, fields["WARC-Payload-Digest"][5:], fields["WARC-Type"], original and page_of(original)))
                yield pa.RecordBatch.from_pylist([dict(zip(_READ.names, r, strict=True)) for r in out], _READ)

    # Shards are read in the tasks that wrote them; a shuffle of their short list would be merged into one task.
    return shards.select("shard").mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def pages_in_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every page as read back from the written archives."""
    folder = new_folder(spark, "archives")
    shards = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    found = cut_lineage(read_archives(shards, folder))
    if not shards.isEmpty():
        folder.remove()
    return found
