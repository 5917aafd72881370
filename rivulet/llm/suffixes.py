"""Exact repeated strings of a fixed length, by suffix order.

A string of ``length`` bytes is repeated if two places in the corpus start with it, and places
with a common start are neighbours in suffix order. A suffix array of a whole corpus would be
far larger than the corpus, so only places that can matter are sorted, and only together with
those they can be equal to:

1. Every string of ``length`` bytes belongs to its anchor, the 32 bytes in it with the least
   hash. Equal strings have equal anchors, so anchors that occur once are left out.
2. Neighbouring strings often share an anchor. If all of them recur around another copy of it,
   comparing one digest settles them; this covers the inside of long repeats.
3. The rest, near the ends of repeats, are sorted as suffixes, one anchor's places together.
   The previous and the next place in that order which start with the same string are the
   earlier and later matches.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import map_rows, read_documents, spread_scan, whole_text
from rivulet.operators.broadcast import broadcast_if_small, materialize

GRAM = 32
#: Strings taken at a time from a long text, and bytes sorted at a time.
SEGMENT, SORTED_BYTES = 1 << 20, 1 << 21
_random = np.random.default_rng(2)
BYTE_CODES = _random.integers(0, 2 ** 63, 256, dtype=np.uint64)
POWERS = _random.integers(0, 2 ** 62, 6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A text with more rows of requests than this isn't broadcast.
BROADCAST_TEXTS = 200_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    hashes, width = BYTE_CODES[data], 1
    for power in POWERS[:5]:
        hashes = hashes[:-width] * power + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes * POWERS[5]


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, last): for each anchor, its hash and the starts of the strings it has."""
    places = np.uint64(2 * SEGMENT - 1)
    found = []
    for at in range(0, max(0, len(data) - length + 1), SEGMENT):
        hashes = gram_hashes(data[at:at + SEGMENT + length - 1])
        least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        width, window = 1, length - GRAM + 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
        anchor = (least & places).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        found.append((hashes[anchor[first]].view(np.int64), first + at, last + at, anchor[first] + at))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in list(zip(*found))[:3])


def anchored(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, around, text_hash, first, last) for the anchors of ``texts`` (text_hash, text);
    ``around`` is a digest of all the strings of an anchor."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                rows, digests, parts = [], [], []
                for k, text in enumerate(some["text"].to_pylist()):
                    data = text.encode()
                    hashes, first, last = anchors(np.frombuffer(data, np.uint8), length)
                    digests += [hashlib.blake2b(data[a:b + length], digest_size=8).digest()
                                for a, b in zip(first.tolist(), last.tolist())]
                    rows.append(np.full(len(first), k))
                    parts.append((hashes, first, last))
                taken = np.concatenate(rows)
                if len(taken):
                    hashes, first, last = (np.concatenate(x) for x in zip(*parts))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes), pa.array(np.frombuffer(b"".join(digests), "<i8")), some["text_hash"].take(pa.array(taken)),
                         pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                        names=["anchor", "around", "text_hash", "first", "last"])

    return texts.select("text_hash", "text").mapInArrow(run, "anchor long, around long, text_hash long, first int, last int")


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of the ``length`` bytes from each position on, by doubling the compared width."""
    ranks, width = data.astype(np.int64), 1
    while width < length:
        step = min(width, length - width)
        pairs = ranks[:len(ranks) - step] * (int(ranks.max()) + 1) + ranks[step:]
        ranks, width = np.unique(pairs, return_inverse=True)[1], width + step
    return ranks


def matched(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """For each context, which of its strings of ``length`` bytes another place starts with too.

    All contexts are one text for the suffix order; strings across two contexts don't count.
    """
    data = np.frombuffer(b"".join(contexts), np.uint8)
    ends = np.cumsum([len(c) for c in contexts])
    starts = np.concatenate([np.arange(e - len(c), e - length + 1) for c, e in zip(contexts, ends)])
    ranks = suffix_ranks(data, length)[starts]
    order = np.argsort(ranks, kind="stable")
    # In suffix order, equal strings are neighbours with their places ascending: the place before
    # is the previous smaller position, an earlier match, and the place after it a later one.
    equal = ranks[order][1:] == ranks[order][:-1]
    found = np.zeros(len(starts), bool)
    found[order[1:][equal]] = True
    found[order[:-1][equal]] = True
    return np.split(found, np.cumsum([len(c) - length + 1 for c in contexts])[:-1])


def partly_repeated(requests: DataFrame, length: int) -> DataFrame:
    """(text_hash, first, last) of the repeated strings among ``requests`` (anchor, text_hash,
    first, context): the places of one anchor meet in one task and are sorted together."""
    def run(batches):
        held, size = [], 0

        def settle(rows):
            out = []
            for row, found in zip(rows, matched([r[3] for r in rows], length)):
                edges = np.flatnonzero(np.diff(found, prepend=False, append=False))
                out += [(row[1], row[2] + a, row[2] + b - 1) for a, b in edges.reshape(-1, 2).tolist()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32()))],
                                              names=["text_hash", "first", "last"]) if out else None

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORTED_BYTES and row[0] != held[-1][0]:
                    if (done := settle(held)) is not None:
                        yield done
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held and (done := settle(held)) is not None:
            yield done

    return (requests.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "text_hash", "first", "context")
            .mapInArrow(run, "text_hash long, first int, last int"))


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes with another start anywhere.

    ``docs`` has doc_id and text. All copies go, the first one too; strings are judged on the
    input and don't cross texts. Returns a row for each row: doc_id, kept (the remaining bytes),
    n_bytes, n_removed and n_spans. Null texts are empty; shorter texts stay whole; repeated rows
    are copies of each other.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))
    copies, _ = broadcast_if_small(texts.where(F.octet_length("text") >= length).groupBy("text_hash").agg(
        F.min("doc_id").alias("one"), F.count("*").alias("copies")))
    # A text with copies is repeated as a whole; one of them stands for all against other texts.
    single = texts.join(copies, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("one"))).select("text_hash", "text")
    places = materialize(anchored(single, length), "anchors")
    kinds = materialize(places.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("text_hash", "first", "last")).alias("place")), "anchor-kinds")
    whole = places.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select("text_hash", "first", "last")
    several = materialize(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor"), "anchors-to-sort")
    wanted, _ = broadcast_if_small(kinds.join(several, "anchor").groupBy("place.text_hash").agg(
        F.collect_list(F.struct("anchor", "place.first", "place.last")).alias("wanted")), BROADCAST_TEXTS)

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = [(w["anchor"], h, w["first"], data[w["first"]:w["last"] + length])
                        for h, text, ws in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns))
                        for data in [text.encode()] for w in ws]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], names=["anchor", "text_hash", "first", "context"])

    contexts = single.join(wanted, "text_hash").select("text_hash", "text", "wanted").mapInArrow(
        cut, "anchor long, text_hash long, first int, context binary")
    spans, _ = broadcast_if_small(whole.union(partly_repeated(contexts, length)).groupBy("text_hash").agg(
        F.collect_set(F.struct("first", "last")).alias("spans")), BROADCAST_TEXTS)

    def make():
        def work(rows: list[dict]) -> list[dict]:
            out = []
            for row in rows:
                data, kept, at, removed, runs = row["text"].encode(), [], 0, 0, 0
                spans = [(0, len(data))] if (row["copies"] or 0) > 1 else sorted(
                    (s["first"], s["last"] + length) for s in row["spans"] or [])
                for a, b in spans:
                    if a > at or not runs:
                        kept.append(data[at:a])
                        runs, at = runs + 1, a
                    removed += max(0, b - at)
                    at = max(at, b)
                out.append({"doc_id": row["doc_id"], "kept": b"".join([*kept, data[at:]]), "n_bytes": len(data),
                            "n_removed": removed, "n_spans": runs})
            return out

        return work

    rows = texts.join(copies.select("text_hash", "copies"), "text_hash", "left").join(spans, "text_hash", "left")
    return map_rows(rows.select("doc_id", "text", "copies", "spans"), make,
                    "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def texts_without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    docs = spread_scan(read_documents(spark, tables).select("doc_id", "text"))
    return without_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
