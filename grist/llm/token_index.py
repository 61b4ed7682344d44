"""Token ids of a corpus in wavelet-matrix files that answer access, count and lookup.

Each file holds the ids of consecutive documents as one bit-plane for each id
bit, highest first. Below each plane the ids with a 0 bit come before those
with a 1 bit, so a token is found by following its bits down with rank, and an
occurrence by following them up with select. Planes are stored in compressed
blocks with the number of ones before each block.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grist.llm import tokens, wordhash
from grist.llm.storage import Folder, new_folder
from grist.session import cut_lineage

BLOCK_BITS = 1 << 16
#: Ids after which a file is closed; only a longer document makes a longer file.
FILE_TOKENS = 1 << 22
END_ID = 1
_MAGIC = b"WVMX0001"


def build(ids: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> bytes:
    """The file of one run of documents whose ids follow each other in ``ids``."""
    bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    level = ids.astype(np.uint16 if bits <= 16 else np.uint32)
    packer = zstandard.ZstdCompressor(level=1)
    parts: list[bytes] = []
    planes = []
    at = 0

    def put(data: bytes) -> int:
        nonlocal at
        parts.append(packer.compress(data))
        at += len(parts[-1])
        return at

    for bit in reversed(range(bits)):
        ones = (level >> level.dtype.type(bit)) & level.dtype.type(1) != 0
        packed = np.packbits(ones, bitorder="little")
        starts = range(0, len(packed), BLOCK_BITS // 8)
        before = [0, *np.cumsum([int(np.bitwise_count(packed[s : s + BLOCK_BITS // 8]).sum()) for s in starts]).tolist()]
        ends = [at, *(put(packed[s : s + BLOCK_BITS // 8].tobytes()) for s in starts)]
        planes.append({"before": before, "ends": ends})
        level = np.concatenate([level[~ones], level[ones]])
    docs = [at, put(np.array([d or 0 for d in doc_ids], "<i8").tobytes())]
    docs += [put(np.array(lengths, "<i8").tobytes()), put(np.array([d is None for d in doc_ids], bool).tobytes())]
    head = packer.compress(json.dumps({"tokens": len(ids), "planes": planes, "docs": docs}).encode())
    return b"".join([_MAGIC, struct.pack("<Q", len(head)), head, *parts])


class TokenFile:
    """Reads one file; single answers decompress one block of each plane."""

    def __init__(self, source):
        self.source = source
        if source.read(8) != _MAGIC:
            raise ValueError("not a token index file")
        (size,) = struct.unpack("<Q", source.read(8))
        head = json.loads(self._unpack(source.read(size)))
        self.base, self.n, self.planes, self.docs = 16 + size, head["tokens"], head["planes"], head["docs"]
        self.zeros = [self.n - p["before"][-1] for p in self.planes]
        self._blocks: dict[tuple[int, int], np.ndarray] = {}

    @staticmethod
    def _unpack(data: bytes) -> bytes:
        return zstandard.ZstdDecompressor().decompress(data)

    def _part(self, begin: int, end: int) -> bytes:
        self.source.seek(self.base + begin)
        return self._unpack(self.source.read(end - begin))

    def _bits(self, plane: int, block: int) -> np.ndarray:
        if (plane, block) not in self._blocks:
            if len(self._blocks) >= 64:
                self._blocks.clear()
            ends = self.planes[plane]["ends"]
            packed = np.frombuffer(self._part(ends[block], ends[block + 1]), np.uint8)
            self._blocks[plane, block] = np.unpackbits(packed, bitorder="little")
        return self._blocks[plane, block]

    def _ones(self, plane: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, rest = divmod(i, BLOCK_BITS)
        before = self.planes[plane]["before"][block]
        return before + (int(self._bits(plane, block)[:rest].sum()) if rest else 0)

    def _select(self, plane: int, bit: int, k: int) -> int:
        """Position of the ``k``-th bit (from 0) of the given value."""
        before = np.array(self.planes[plane]["before"])
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK_BITS, self.n) - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        length = min(BLOCK_BITS, self.n - block * BLOCK_BITS)
        inside = np.flatnonzero(self._bits(plane, block)[:length] == bit)
        return block * BLOCK_BITS + int(inside[k - before[block]])

    def token(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for plane in range(len(self.planes)):
            bit = int(self._bits(plane, i // BLOCK_BITS)[i % BLOCK_BITS])
            ones = self._ones(plane, i)
            i = self.zeros[plane] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            a, b = self._ones(plane, begin), self._ones(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                begin, end = self.zeros[plane] + a, self.zeros[plane] + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often an id occurs in a range of positions."""
        a, b = self._range(token, begin, self.n if end is None else end)
        return b - a

    def locate(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of an id."""
        begin, end = self._range(token, 0, self.n)
        if not 0 <= k < end - begin:
            raise IndexError(k)
        i = begin + k
        for plane in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            i = self._select(plane, bit, i - self.zeros[plane] if bit else i)
        return i

    def tokens(self) -> np.ndarray:
        """All ids, rebuilt from the lowest plane up."""
        values = np.zeros(self.n, np.uint32 if len(self.planes) > 16 else np.uint16)
        for plane in reversed(range(len(self.planes))):
            ends = self.planes[plane]["ends"]
            packed = b"".join(self._part(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True))
            ones = np.unpackbits(np.frombuffer(packed, np.uint8), count=self.n, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[~ones] = values[: self.zeros[plane]]
            above[ones] = values[self.zeros[plane] :] | values.dtype.type(1 << (len(self.planes) - 1 - plane))
            values = above
        return values.astype("<u4")

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """The ids of the file's documents and their numbers of tokens."""
        ids, lengths, none = (self._part(a, b) for a, b in zip(self.docs[:-1], self.docs[1:], strict=True))
        null = np.frombuffer(none, bool)
        return pa.array(np.frombuffer(ids, "<i8"), mask=null).to_pylist(), np.frombuffer(lengths, "<i8")


def write_token_files(docs: DataFrame, folder: Folder, vocabulary: str, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all texts in ascending doc_id order into files of ``folder``, and list the files.

    Each text (null counts as empty) is followed by the end id. Every row is
    kept, with repeated ids next to each other and null ids first. The list
    has ``file``, ``part``, ``number`` and ``tokens``; sorted by part and
    number, the files follow each other in document order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = tokens.word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        ids: list[bytes] = []
        names: list[int | None] = []
        size = 0
        end = np.array([END_ID], "<u4").tobytes()

        def flush() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{number:06d}.wvm"
            folder.write(name, build(np.frombuffer(b"".join(ids), "<u4"), names, [len(x) // 4 for x in ids]))
            return pa.RecordBatch.from_pydict({"file": [name], "part": [part], "number": [number], "tokens": [size // 4]})

        for batch in wordhash.in_slices(batches, "text", 8_000_000):
            texts = encoder.encode(batch.column("text").cast(pa.large_binary()).to_pylist())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids.append(text + end)
                names.append(doc_id)
                size += len(text) + 4
                if size >= 4 * file_tokens:
                    yield flush()
                    ids, names, size, number = [], [], 0, number + 1
        if ids:
            yield flush()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return cut_lineage(ordered.mapInArrow(write, "file string, part long, number long, tokens long"))


def read_token_files(files: DataFrame, folder: Folder) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with folder.open(row["file"]) as source:
                    file = TokenFile(source)
                    ids, (doc_ids, lengths) = file.tokens().tobytes(), file.documents()
                ends = np.cumsum(lengths)
                spans = zip((4 * (ends - lengths)).tolist(), (4 * ends).tolist(), strict=True)
                crcs = [zlib.crc32(ids[a:b]) for a, b in spans]
                columns = [pa.array(doc_ids, pa.int64()), row["start"] + ends - lengths, lengths, pa.array(crcs, pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("part").orderBy("number")
    placed = files.join(parts, "part").select(
        "file", (F.col("before") + F.sum("tokens").over(within) - F.col("tokens")).alias("start")
    )
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(n, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from the index files."""
    folder = new_folder(spark, "token-index")
    files = write_token_files(
        spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokens.vocabulary_path()
    )
    found = cut_lineage(read_token_files(files, folder))
    if not files.isEmpty():
        folder.remove()
    return found
