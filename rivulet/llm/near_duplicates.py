"""Near-duplicate texts: a Jaccard join on word shingles with Bayesian pruning.

Texts are compared by their sets of five-word shingles.

1. Texts with equal sets are one class; only its representative is compared.
2. Representatives with equal MinHash values in one of several bands are candidates. Each is
   paired with the least representative of its band value, so a value shared by very many
   texts makes as many pairs as texts, not their square.
3. A pair's MinHash values are compared a few at a time. As soon as the posterior probability
   that its similarity reaches the threshold falls below a tolerance, the pair is dropped.
4. A dropped pair says nothing about the other texts of its band value. Where one was dropped, the
   texts that aren't surely close to the least one are compared with each other too, in tiles.
5. What stays connected forms clusters. Inside a cluster all similarities are computed exactly,
   in tiles of bounded size, so large clusters spread over many tasks. Links are counted there
   and never written out pair by pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.decontaminate import word_hashes
from rivulet.llm.texts import read_documents, spread_scan, whole_text
from rivulet.operators.broadcast import broadcast_if_small, materialize

SHINGLE = 5
BANDS, ROWS = 40, 6
#: MinHash values compared before each decision to drop a pair.
STEP = 24
TILE_SHINGLES = 1 << 20
#: Texts of a band value in each of the two blocks of a tile.
TILE_TEXTS = 512
_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 2 ** 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2 ** 63, BANDS * ROWS, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles_of(words: np.ndarray) -> np.ndarray:
    """The sorted set of hashes of five words in a row; a shorter text is one shingle."""
    words = words.view(np.uint64)
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = mixed(total + words[k:len(words) - width + 1 + k])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """BANDS * ROWS MinHash values of 32 bits."""
    least = np.full(BANDS * ROWS, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(shingles), 512):
        hashes = (shingles[at:at + 512, None] * FACTORS + SHIFTS) >> np.uint64(32)
        least = np.minimum(least, hashes.min(axis=0).astype(np.uint32))
    return least


def set_hash(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def word_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    words = batch["words"]
    values, ends = words.values.to_numpy(zero_copy_only=False), words.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def described(texts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, set, bands, marks) of ``texts`` (doc_id, text_hash, words); texts
    without words are left out. ``marks`` has one byte of each MinHash value."""
    powers = (np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                taken, sets, bands, marks = [], [], [], []
                for k, words in enumerate(word_arrays(some)):
                    if len(words):
                        own = shingles_of(words)
                        values = signature(own)
                        taken.append(k)
                        sets.append(set_hash(own))
                        keys = (mixed(values.reshape(BANDS, ROWS).astype(np.uint64) + powers) * powers).sum(axis=1, dtype=np.uint64)
                        bands.append(mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                        marks.append((values & np.uint32(255)).astype(np.uint8).tobytes())
                if taken:
                    yield pa.RecordBatch.from_arrays(
                        [some["doc_id"].take(pa.array(taken)), some["text_hash"].take(pa.array(taken)),
                         pa.array(sets, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                        names=["doc_id", "text_hash", "set", "bands", "marks"])

    return texts.mapInArrow(run, "doc_id long, text_hash long, set long, bands array<long>, marks binary")


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, the fewest equal ones that keep a pair.

    With a uniform prior, ``m`` equal of ``n`` values leave a Beta(m + 1, n - m + 1) posterior
    of the similarity; its share above ``threshold`` is a binomial sum.
    """
    def above(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if above(m, n) >= tolerance)
            for n in range(STEP, BANDS * ROWS + 1, STEP)}


def surely_close(threshold: float, tolerance: float) -> int:
    """The fewest equal MinHash values that make a similarity below ``threshold`` as unlikely as ``tolerance``."""
    n = BANDS * ROWS
    below, most = 0.0, n + 1
    for m in range(n, -1, -1):
        below = sum(math.comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1, n + 2))
        if below > tolerance:
            break
        most = m
    return most


def not_dropped(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray,
                enough: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of the pairs ``a[i], b[j]`` of marks that aren't dropped on the way, and their equal values."""
    equal = np.zeros(len(i), np.int64)
    for n, least in enough.items():
        equal = equal + (a[i, n - STEP:n] == b[j, n - STEP:n]).sum(axis=1)
        left = equal >= least
        i, j, equal = i[left], j[left], equal[left]
    return i, j, equal


def likely(pairs: DataFrame, threshold: float, tolerance: float, slack: float) -> DataFrame:
    """The rows of ``pairs`` (a, b, marks_a, marks_b) that aren't dropped on the way, as (a, b, close).

    What has a similarity of ``threshold`` to a ``close`` text isn't dropped against its partner.
    """
    enough, close = least_matches(threshold - slack, tolerance), surely_close(1 - slack, tolerance)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("marks_a", "marks_b"))
            every = np.arange(batch.num_rows)
            left, _, equal = not_dropped(a, b, every, every, enough)
            yield pa.RecordBatch.from_arrays([batch["a"].take(pa.array(left)), batch["b"].take(pa.array(left)),
                                              pa.array(equal >= close)], names=["a", "b", "close"])

    return pairs.mapInArrow(run, "a long, b long, close boolean")


def likely_in_tile(members: list[dict], diagonal: bool, enough: dict[int, int]) -> list[tuple[int, int]]:
    """Edges between the connected parts of a tile's texts, from the pairs that aren't dropped."""
    marks = np.frombuffer(b"".join(m["marks"] for m in members), np.uint8).reshape(len(members), -1)
    first, part = np.array([m["first_side"] for m in members], bool), np.array([m["part"] for m in members])
    if diagonal:
        i, j = np.triu_indices(len(members), 1)
    else:
        i, j = (x.ravel() for x in np.meshgrid(np.flatnonzero(first), np.flatnonzero(~first)))
    new = part[i] != part[j]
    i, j, _ = not_dropped(marks, marks, i[new], j[new], enough)
    return list(set(zip(part[i].tolist(), part[j].tolist())))


def likely_among_others(paired: DataFrame, kept: DataFrame, parts: DataFrame, marks: DataFrame,
                        threshold: float, tolerance: float) -> DataFrame:
    """Edges (a, b) between texts of a band value that a comparison with its pivot can't connect.

    ``paired`` has (band, a, b), a text and the pivot of its band value, ``kept`` the pairs
    (a, b, close) that weren't dropped, and ``parts`` (node, label) what these connect. Only texts
    of different parts are compared, block by block, so a band value that very many texts share
    spreads over many tasks.
    """
    others = (paired.join(kept, ["a", "b"], "left").where("close is null or not close").select("band", F.col("a").alias("set"))
              .join(parts.withColumnRenamed("node", "set"), "set", "left")
              .select("band", "set", F.coalesce("label", "set").alias("part")))
    others = materialize(others, "band-others")
    sizes, _ = broadcast_if_small(others.groupBy("band").agg(
        F.ceil(F.count("*") / TILE_TEXTS).cast("int").alias("blocks"), F.min("part").alias("least"), F.max("part").alias("most"))
        .where("least != most").select("band", "blocks"))
    tiles = in_tiles(others.join(sizes, "band").join(marks, "set"), "band", ["set", "part", "marks"])
    enough = least_matches(threshold, tolerance)

    def run(batches):
        for (_, i, j), group in tile_rows(batches, "band"):
            found = likely_in_tile(group, i == j, enough)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    return tiles.mapInArrow(run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b): the least node connected with it.

    Every step takes the least label among the neighbours and then the label of that label, so
    long paths shrink quickly; each is written to the checkpoint folder.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("label")), "labels")
    while True:
        side, _ = broadcast_if_small(labels.withColumnsRenamed({"node": "b", "label": "near"}))
        nearest = both.join(side, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        stepped, _ = broadcast_if_small(labels.join(nearest, "node").select("node", F.least("label", "near").alias("next"), "label"))
        jump = stepped.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        moved = materialize(stepped.join(jump, "next").select("node", F.least("next", "beyond").alias("next"), "label"), "labels")
        changed = moved.where("next != label").limit(1).count()
        labels = moved.select("node", F.col("next").alias("label"))
        if not changed:
            return labels


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets in ``a`` with all in ``b``."""
    values = np.intersect1d(np.concatenate(a), np.concatenate(b))
    out = np.zeros((len(a), len(b)), np.float32)
    width = max(64, (1 << 23) // (len(a) + len(b)))
    for at in range(0, len(values), width):
        part = values[at:at + width]

        def held(sets: list[np.ndarray]) -> np.ndarray:
            table = np.zeros((len(sets), len(part)), np.float32)
            for k, own in enumerate(sets):
                own = own[np.searchsorted(own, part[0]):np.searchsorted(own, part[-1], "right")]
                places = np.searchsorted(part, own)
                table[k, places[part[places] == own]] = 1
            return table

        out += held(a) @ held(b).T
    return out


def roots_of(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row of each row's connected part."""
    root = np.full(len(linked), -1)
    for k in range(len(linked)):
        if root[k] < 0:
            front = np.array([k])
            root[k] = k
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = k
    return root


def linked_in_tile(members: list[dict], diagonal: bool, threshold: float) -> list[tuple[int, int, int]]:
    """(set, copies of all texts linked to it, a set connected with it) for a tile's sets."""
    sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
    sizes, copies = np.array([len(s) for s in sets]), np.array([m["copies"] for m in members])
    first = np.array([m["first_side"] for m in members], bool)
    a, b = (np.arange(len(sets)),) * 2 if diagonal else (np.flatnonzero(first), np.flatnonzero(~first))
    if not len(a) or not len(b):
        return []
    shared = overlaps([sets[k] for k in a], [sets[k] for k in b])
    near = shared >= threshold * (sizes[a][:, None] + sizes[b] - shared) - 1e-3
    if diagonal:
        np.fill_diagonal(near, False)
    linked = np.zeros((len(sets), len(sets)), bool)
    linked[np.ix_(a, b)] = near
    linked |= linked.T
    root = roots_of(linked)
    return [(m["set"], int(n), members[r]["set"]) for m, n, r in zip(members, (linked @ copies).tolist(), root.tolist()) if n]


def in_tiles(members: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Deal ``members`` (group, blocks, set, ...) to tiles (group, i, j) of two blocks each, sorted by tile."""
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.least(F.col("block"), j).cast("int").alias("i"), F.greatest(F.col("block"), j).cast("int").alias("j")))
    key = [group, "i", "j"]
    return (members.withColumn("block", block).withColumn("tile", F.explode(others))
            .select(group, "tile.i", "tile.j", (F.col("block") == F.col("tile.i")).alias("first_side"), *columns)
            .repartition(*key).sortWithinPartitions(*key))


def tile_rows(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[tuple[tuple, list[dict]]]:
    """The key (group, i, j) and the rows of each tile."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist())
    for key, members in groupby(rows, key=lambda r: (r[group], r["i"], r["j"])):
        yield key, list(members)


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count the links inside clusters exactly.

    ``members`` has (cluster, blocks, set, copies, shingles). A cluster of ``blocks`` blocks is
    compared block by block; a tile holds two blocks, whatever the size of the cluster.
    """
    def run(batches):
        for (_, i, j), group in tile_rows(batches, "cluster"):
            found = linked_in_tile(group, i == j, threshold)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["set", "links", "root"])

    return in_tiles(members, "cluster", ["set", "copies", "shingles"]).mapInArrow(run, "set long, links long, root long")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4, slack: float = 0.2) -> DataFrame:
    """Class and number of near duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, text_hash, class_id (the least doc_id among the texts connected by links) and
    n_links: how many other rows have a similarity of at least ``threshold``. Case and
    punctuation don't count. Texts of fewer than five words are one shingle. Texts without words,
    null ones among them, have no links and are their own class. Pairs are dropped once a similarity of
    ``threshold - slack`` is as unlikely as ``tolerance``: the slack keeps texts together that are
    close to each other but less so to the one that both were paired with.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    hashed = described(texts.select("doc_id", "text_hash", word_hashes(F.col("text")).alias("words")))
    each = materialize(hashed, "signatures")
    sets = materialize(each.groupBy("set").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("copies"),
        F.first("bands").alias("bands"), F.first("marks").alias("marks")), "shingle-sets")
    banded = sets.select("set", F.explode("bands").alias("band"))
    pivots = materialize(banded.groupBy("band").agg(F.min("set").alias("pivot"), F.max("set").alias("last"))
                         .where("pivot != last").select("band", "pivot"), "band-pivots")
    paired = banded.join(pivots, "band").where("set != pivot").select("band", F.col("set").alias("a"), F.col("pivot").alias("b"))
    pairs = paired.select("a", "b").distinct()
    marks = sets.select("set", "marks")
    with_marks = (pairs.join(marks.withColumnsRenamed({"set": "a", "marks": "marks_a"}), "a")
                  .join(marks.withColumnsRenamed({"set": "b", "marks": "marks_b"}), "b"))
    kept_pairs = materialize(likely(with_marks, threshold, tolerance, slack), "likely-pairs")
    parts = components(kept_pairs.select("a", "b"))
    more = likely_among_others(paired, kept_pairs, parts, marks, threshold - slack, tolerance)
    clusters = components(parts.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more)).withColumnsRenamed({"node": "set", "label": "cluster"})

    chosen, _ = broadcast_if_small(clusters.join(sets.select("set", "copies", "first"), "set")
                                   .select("cluster", "set", "copies", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    kept = ["cluster", "set", "copies"]
    words = texts.join(chosen, same).select(*kept, word_hashes(F.col("text")).alias("words")).dropDuplicates(["set"])

    def run(batches):
        for batch in batches:
            own = [shingles_of(w).tobytes() for w in word_arrays(batch)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(own, pa.binary())], names=[*kept, "shingles"])

    members = materialize(words.mapInArrow(run, "cluster long, set long, copies long, shingles binary"), "cluster-shingles")
    blocks, _ = broadcast_if_small(members.groupBy("cluster").agg(
        F.ceil(F.sum(F.length("shingles")) / (8 * TILE_SHINGLES) + F.count("*") / 2048).cast("int").alias("blocks")))
    links = materialize(exact_links(members.join(blocks, "cluster"), threshold), "links")

    labels = components(links.select(F.col("set").alias("a"), F.col("root").alias("b")))
    firsts = (sets.select("set", "first").join(labels, F.col("set") == F.col("node")).groupBy("label")
              .agg(F.min("first.doc_id").alias("class_id")))
    classes, _ = broadcast_if_small(labels.join(firsts, "label").join(
        links.groupBy("set").agg(F.sum("links").alias("links")), F.col("node") == F.col("set"), "left").select("set", "class_id", "links"))
    found = (each.select("doc_id", "text_hash", "set").join(sets.select("set", "copies", F.col("first.doc_id").alias("own_class")), "set")
             .join(classes, "set", "left")
             .select("doc_id", "text_hash", F.coalesce("class_id", "own_class").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    wordless = texts.where(F.size(word_hashes(F.col("text"))) == 0).select(
        "doc_id", "text_hash", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(wordless)


def one_of_each_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the one with the least doc_id.

    Rows that agree in doc_id and text are one document and stay or go together. Texts without
    words all stay.
    """
    classes = near_duplicates(docs, threshold).where("n_links > 0")
    firsts, _ = broadcast_if_small(classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")))
    dropped, _ = broadcast_if_small(classes.join(firsts, "class_id").where(F.struct("doc_id", "text_hash") != F.col("first"))
                                    .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct())
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(whole_text()) == F.col("__hash"))
    return docs.join(dropped, same, "left_anti")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicates(spread_scan(read_documents(spark, tables).select("doc_id", "text"))).drop("text_hash")
