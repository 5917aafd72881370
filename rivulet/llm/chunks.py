"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text and cuts it wherever the hash is small, so cuts
depend on the last 32 bytes only: an insertion moves later text but not its cuts. Chunks are
compared by digest over the whole corpus, and a run of chunks that all occur earlier is removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import map_rows, read_documents, spread_scan, whole_text
from rivulet.operators.broadcast import materialize

#: Bytes between two small hashes on average, and bytes that a cut needs since the last of them.
MEAN_GAP, LEAST_GAP = 36, 16
#: One fixed random number for each byte.
GEAR = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=4).digest() for b in range(256)), "<u4")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: ``h = 2 * h + GEAR[byte]`` in 32 bits, so byte ``i - k``
    counts 2**k times. Five doublings of the window make it, without a loop over bytes."""
    rolled = GEAR[data]
    for k in (1, 2, 4, 8, 16):
        longer = rolled.copy()
        longer[k:] += rolled[:-k] << np.uint32(k)
        rolled = longer
    return rolled


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of ``data`` end; never inside a UTF-8 character."""
    if not len(data):
        return np.zeros(0, np.int64)
    small = np.flatnonzero(gear_hashes(data) < np.uint32(2 ** 32 // MEAN_GAP)) + 1
    ends = small[np.diff(small, prepend=-LEAST_GAP) >= LEAST_GAP]
    ends = ends[ends < len(data)]
    return np.append(ends[(data[ends] & 0xC0) != 0x80], len(data))


def text_chunks(docs: DataFrame) -> DataFrame:
    """The chunks of ``docs`` (doc_id, text): (doc_id, text_hash, at, size, high, low), the last
    two being the halves of a 128-bit digest."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                digests, places, sizes, rows = [], [], [], []
                for k, text in enumerate(some["text"].to_pylist()):
                    data = text.encode()
                    ends = chunk_ends(np.frombuffer(data, np.uint8))
                    starts = np.append(0, ends[:-1])[:len(ends)]
                    digests += [hashlib.blake2b(data[a:b], digest_size=16).digest()
                                for a, b in zip(starts.tolist(), ends.tolist())]
                    places.append(starts)
                    sizes.append(ends - starts)
                    rows.append(np.full(len(ends), k))
                taken = pa.array(np.concatenate(rows))
                halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"].take(taken), some["text_hash"].take(taken),
                     pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(sizes), pa.int32()),
                     pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                    names=["doc_id", "text_hash", "at", "size", "high", "low"])

    return docs.mapInArrow(run, "doc_id long, text_hash long, at int, size int, high long, low long")


def runs_of(chunks: list[dict], least: int, length: int) -> list[tuple[int, int]]:
    """Merge neighbouring chunks (at, size) and keep runs of at least ``least`` bytes
    and one that covers all ``length`` bytes of the text."""
    runs: list[tuple[int, int]] = []
    for at, size in sorted((c["at"], c["size"]) for c in chunks):
        if runs and runs[-1][1] == at:
            runs[-1] = (runs[-1][0], at + size)
        else:
            runs.append((at, at + size))
    return [r for r in runs if r[1] - r[0] >= min(least, length)]


def without_repeats(docs: DataFrame, least_run: int = 64) -> DataFrame:
    """Remove from each text the runs of chunks that occur earlier in the corpus.

    ``docs`` has doc_id and text. The first copy, by doc_id and place, stays. Runs shorter than
    ``least_run`` bytes stay too, so common phrases are left alone, unless they are the whole text. Returns a row for each row:
    doc_id, text (what is left), n_bytes, n_removed, n_spans. Null texts are empty. Rows that
    agree in doc_id and text are one document and keep or lose the same passages.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    chunks = text_chunks(texts)
    place = F.struct("doc_id", "text_hash", "at")
    repeated = materialize(chunks.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                           .where("first != last").select("high", "low", "first"), "repeated-chunks")
    # Both sides are read and shuffled afresh, so a chunk with very many copies can be split.
    later = (chunks.join(repeated, ["high", "low"]).where(~place.eqNullSafe(F.col("first")))
             .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "size")).alias("chunks"))
             .withColumnsRenamed({"doc_id": "id", "text_hash": "hash"}))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))

    def make():
        def work(rows: list[dict]) -> list[dict]:
            out = []
            for row in rows:
                data, at, kept = row["text"].encode(), 0, []
                runs = runs_of(row["chunks"] or [], least_run, len(data))
                for a, b in runs:
                    kept.append(data[at:a])
                    at = b
                out.append({"doc_id": row["doc_id"], "text": b"".join([*kept, data[at:]]).decode(),
                            "n_bytes": len(data), "n_removed": sum(b - a for a, b in runs), "n_spans": len(runs)})
            return out

        return work

    return map_rows(texts.join(later, same, "left").select("doc_id", "text", "chunks"), make,
                    "doc_id long, text string, n_bytes long, n_removed long, n_spans long")


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return without_repeats(spread_scan(read_documents(spark, tables).select("doc_id", "text")))
