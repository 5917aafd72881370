"""Token ids on disk as wavelet matrices, one per shard of documents.

A wavelet matrix holds a sequence of ids as one plane of bits per binary digit. Each plane
sorts the sequence stably by that digit before the next plane is cut, and keeps the number
of ones before every block of 512 bits. That is all it takes to read any position, count an
id before a position, and find its k-th occurrence, without unpacking the shard.

The store is a folder of zstd-compressed Parquet files written by Spark, so a lost task is
simply written again, and any file system that Spark writes to will do. A row is a shard: its
place in the corpus, the documents it holds with their lengths, and the planes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.bpe import byte_bpe_path, shared_encoder
from rivulet.llm.texts import map_rows, read_documents, whole_text
from rivulet.operators.broadcast import broadcast_if_small
from rivulet.session import scratch_path
from rivulet.sources.files import write_parallelism

BLOCK = 64  # bytes of a plane between two entries of its directory of ones
TEXT_BYTES = 4 << 20  # of texts are encoded at once, or one longer text with its neighbours
SHARD_DDL = ("part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, "
             "planes binary")
ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class WaveletMatrix:
    """Bit planes of a sequence of ids, with rank directories."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self.ranks = [self._directory(p) for p in planes]
        self.zeros = [size - int(ONES[p].sum(dtype=np.int64)) for p in planes]

    @staticmethod
    def _directory(plane: np.ndarray) -> np.ndarray:
        ones = np.add.reduceat(ONES[plane], np.arange(0, len(plane), BLOCK), dtype=np.int64) if len(plane) else []
        return np.concatenate(([0], np.cumsum(ones))).astype(np.int64)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        row = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        planes = []
        for digit in reversed(range(digits)):
            ones = (row & row.dtype.type(1 << digit)) != 0
            planes.append(np.packbits(ones))
            # Positions from flatnonzero are several times faster here than boolean masks.
            row = np.concatenate((row.take(np.flatnonzero(~ones)), row.take(np.flatnonzero(ones))))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return struct.pack("<QB", self.size, len(self.planes)) + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, digits = struct.unpack_from("<QB", data)
        planes = np.frombuffer(data, np.uint8, offset=9).reshape(digits, -(-size // 8))
        return cls(size, list(planes))

    def _ones(self, k: int, end: int) -> int:
        """Ones of plane ``k`` before position ``end``."""
        block, plane = end // 8 // BLOCK, self.planes[k]
        whole = int(self.ranks[k][block] + ONES[plane[block * BLOCK:end // 8]].sum(dtype=np.int64))
        return whole + (bin(int(plane[end // 8]) >> (8 - end % 8)).count("1") if end % 8 else 0)

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for k, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(k, at)
            at = self.zeros[k] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _descend(self, value: int, end: int) -> tuple[int, int]:
        """Where the ids equal to ``value`` among the first ``end`` lie after the last plane."""
        start = 0
        for k in range(len(self.planes)):
            a, b = self._ones(k, start), self._ones(k, end)
            if value >> (len(self.planes) - 1 - k) & 1:
                start, end = self.zeros[k] + a, self.zeros[k] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end``, by default in the whole shard."""
        if value >> len(self.planes):
            return 0
        start, stop = self._descend(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, k: int) -> int:
        """The position of the ``k``-th occurrence of an id, from 0; -1 if there are fewer."""
        if k < 0 or k >= self.count(value):
            return -1
        at = self._descend(value, self.size)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, at - self.zeros[level] if bit else at, bit)
        return at

    def _select(self, k: int, nth: int, bit: int) -> int:
        """The position of the ``nth`` one or zero of a plane."""
        before = self.ranks[k] if bit else np.arange(len(self.ranks[k])) * BLOCK * 8 - self.ranks[k]
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self.planes[k][block * BLOCK:(block + 1) * BLOCK])
        return block * BLOCK * 8 + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def to_ids(self) -> np.ndarray:
        """The whole sequence, by undoing the planes from the last to the first."""
        row = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k], count=self.size).view(bool)
            up = np.empty_like(row)
            up[np.flatnonzero(~ones)] = row[:self.zeros[k]]
            up[np.flatnonzero(ones)] = row[self.zeros[k]:] | row.dtype.type(1 << (len(self.planes) - 1 - k))
            row = up
        return row


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                 shard_tokens: int = 1 << 20) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending order of doc_id.

    Every document ends with ``end_id``; null texts are empty. A shard closes once it holds
    ``shard_tokens`` ids, and a document is never split, so only a single longer text makes a
    larger shard. Rows with the same doc_id are ordered by their text; null ids come first.
    An existing ``path`` is refused. An empty table writes no shards.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    placed = rows.repartitionByRange(write_parallelism(rows), *order).sortWithinPartitions(*order)

    def run(batches):
        encoder, part = shared_encoder(tokenizer), TaskContext.get().partitionId()
        shard, doc_ids, ids, held = 0, [], [], 0

        def close():
            whole = np.concatenate(ids)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                "n_tokens": pa.array([len(whole)], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                "planes": pa.array([WaveletMatrix.build(whole).to_bytes()], pa.binary())})

        for batch in batches:
            # Texts are encoded together up to TEXT_BYTES, so that words they share are looked up once.
            held_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // TEXT_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(held_bytes)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                some = batch.slice(start, stop - start)
                for doc_id, found in zip(some["doc_id"].to_pylist(), encoder.encode_all(some["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    ids.append(np.append(found, np.uint32(end_id)))
                    held += len(ids[-1])
                    if held >= shard_tokens:
                        yield close()
                        shard, doc_ids, ids, held = shard + 1, [], [], 0
        if ids:
            yield close()

    placed.mapInArrow(run, SHARD_DDL).write.option("compression", "zstd").parquet(path)


def checksum(ids: np.ndarray) -> int:
    """The unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def read_tokens(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """One row per document of a token store: doc_id, ``start`` (the ids of all documents
    before it), ``n_tokens`` and ``ids``, read back from the bit planes.

    With ``checksums``, ``ids_crc32`` takes the place of ``ids``. It is worked out where a shard is
    unpacked, so no ids leave the task.
    """
    shards = spark.read.schema(SHARD_DDL).parquet(path)
    # One small row per shard: a million ids each, so even a huge corpus has few of them.
    sizes = shards.select("part", "shard", "n_tokens")
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
    column, kind, of = ("ids_crc32", "long", checksum) if checksums else ("ids", "array<int>", lambda ids: ids.astype(np.int32))

    def make():
        def work(rows: list[dict]) -> list[dict]:
            out = []
            for row in rows:
                ids, at = WaveletMatrix.from_bytes(row["planes"]).to_ids(), 0
                for doc_id, n in zip(row["doc_ids"], row["lengths"]):
                    out.append({"part": row["part"], "shard": row["shard"], "doc_id": doc_id,
                                "offset": at, "n_tokens": n, column: of(ids[at:at + n])})
                    at += n
            return out

        return work

    ddl = f"part int, shard int, doc_id long, offset long, n_tokens long, {column} {kind}"
    starts, _ = broadcast_if_small(starts)
    return (map_rows(shards, make, ddl, rows_at_once=1).join(starts, ["part", "shard"])
            .select("doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", column))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token store of ``documents`` and return each document's place and checksum."""
    path = scratch_path(spark, "token-store")
    write_tokens(read_documents(spark, tables), path, byte_bpe_path())
    return read_tokens(spark, path, checksums=True)
