"""Ranked search of every document for each of many items, such as benchmark questions.

Terms have owners: stage 0 owns the rarest terms and the last stage the most common ones. An item
travels through the stages as a bundle that carries its terms and the scores its documents have
collected so far, and each stage adds what its own terms contribute. After a stage the tenth best score
of an item is a floor for its final result. A document that can't reach the floor any more, even
with the full weight of all terms still to come, leaves the bundle. That drops no result: scores only
grow, so the floor only rises, and a document that has left can never reach it later.

Documents are dealt into blocks and items into groups. A bundle holds one block's scores, so a term in
every document, or an item that matches them all, is shared out over all blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.texts import read_documents, spread_scan, whole_text
from rivulet.operators.broadcast import materialize

STAGES = 4
DOCS_PER_BLOCK, ITEMS_PER_GROUP = 4096, 1024
MARKS = 1 << 22  # places in the map of item terms that readers of documents hold, half a megabyte

# Bytes as term characters: A-Z become lower case, ASCII characters but letters and digits separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

BUNDLE_DDL = ("items long, block long, item long, terms array<long>, owners array<int>, rest array<long>, "
              "docs array<long>, scores array<long>, best array<long>")


def _binary(column: pa.Array) -> pa.Array:
    return column.cast(pa.binary())


def item_terms(items: DataFrame) -> DataFrame:
    """(item, term): the different terms of each row of ``items`` (item, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(item, term) for item, text in zip(batch.column(0).to_pylist(), _binary(batch.column(1)))
                     for term in set(text.as_py().translate(TERM_BYTES).split())]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in pairs], pa.int64()),
                                              pa.array([t for _, t in pairs], pa.binary()).cast(pa.string())],
                                             names=["item", "term"])

    return items.mapInArrow(run, "item long, term string")


def _mark(term: Column) -> Column:
    return F.pmod(F.crc32(term.cast("binary")), F.lit(MARKS)).cast("int")


def document_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, n, terms, uses): each document's number of terms, and its uses of ``terms``.

    The tasks know ``terms`` by a map of hashed places, which has the same size however many there
    are. Other terms that fall on a marked place are kept too, for a later join to remove.
    """
    from zlib import crc32

    places = [r[0] for r in terms.select(_mark(F.col("term"))).distinct().toLocalIterator()]
    marks = np.zeros(MARKS, bool)
    marks[places] = True
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(marks).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(np.frombuffer(packed.value, np.uint8)).tobytes()
        wanted: dict[bytes, bool] = {}
        for batch in batches:
            sizes, found, uses, ends = [], [], [], [0]
            for text in _binary(batch.column(1)):
                split = text.as_py().translate(TERM_BYTES).split()
                sizes.append(len(split))
                for term, n in Counter(split).items():
                    keep = wanted.get(term)
                    if keep is None:
                        keep = wanted[term] = marked[crc32(term) % MARKS] == 1
                    if keep:
                        found.append(term)
                        uses.append(n)
                ends.append(len(found))
                if len(wanted) > 500_000:
                    wanted.clear()
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(found, pa.binary()).cast(pa.string())),
                pa.ListArray.from_arrays(ends, pa.array(uses, pa.int64()))], names=["doc_id", "n", "terms", "uses"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return spread_scan(plain).mapInArrow(run, "doc_id long, n long, terms array<string>, uses array<long>")


def _postings(read: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """What each term adds to each document, and the weighted terms.

    Returns (doc, term_no, owner, part), (term, weight, owner, most, term_no) and the number of documents.
    """
    docs, length = read.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
    uses = read.select("doc", "n", F.explode(F.arrays_zip("terms", "uses")).alias("u")).select("doc", "n", "u.terms", "u.uses")
    uses = uses.withColumnRenamed("terms", "term")
    pull = F.lit(10) + F.call_function("div", F.col("n") * F.lit(90 * docs), F.lit(max(length or 0, 1)))
    share = F.call_function("div", F.col("uses") * 1_000_000_000, F.col("uses") * 1000 + pull * 8)
    held = uses.select("doc", "term", share.alias("share"))
    weight = F.floor(F.log(F.lit(2.0 * docs + 2) / (F.col("df") * 2 + 1)) * 1000).cast("long")
    heaviest = float(np.log((2.0 * docs + 2) / 3) * 1000) or 1.0
    owner = F.least(F.lit(STAGES - 1), F.floor((1 - F.col("weight") / F.lit(heaviest)) * STAGES)).cast("int")
    weighted = (held.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("share").alias("share"))
                .join(terms, "term", "left_semi").withColumn("weight", weight).where(F.col("weight") > 0)
                .select("term", "weight", owner.alias("owner"),
                        (F.col("weight") * F.col("share")).alias("most")))
    numbered = materialize(weighted.withColumn("term_no", F.monotonically_increasing_id()), "search-terms")
    parts = held.join(numbered, "term").select("doc", "term_no", "owner", (F.col("weight") * F.col("share")).alias("part"))
    return parts, numbered, docs


def _stage(owner: int, k: int):
    """The work of one stage on the bundles and postings of one block."""
    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not bundles.num_rows:
            return bundles.select([f.split()[0] for f in BUNDLE_DDL.split(", ")])
        carried = [(b["docs"] or [], b["scores"] or []) for b in bundles.select(["docs", "scores"]).to_pylist()]
        added_to = postings["doc"].to_numpy()
        docs = np.unique(np.concatenate([added_to, *(np.asarray(d, np.int64) for d, _ in carried)]).astype(np.int64))
        scores = np.zeros((bundles.num_rows, len(docs)), np.int64)
        for row, (held, values) in enumerate(carried):
            scores[row, np.searchsorted(docs, held)] = values
        askers: dict[int, list[int]] = {}
        for row, (terms, owners) in enumerate(zip(bundles["terms"].to_pylist(), bundles["owners"].to_pylist())):
            for term, stage in zip(terms, owners):
                if stage == owner:
                    askers.setdefault(term, []).append(row)
        order = np.argsort(postings["term_no"].to_numpy(), kind="stable")
        terms, starts = np.unique(postings["term_no"].to_numpy()[order], return_index=True)
        places, parts = np.searchsorted(docs, added_to[order]), postings["part"].to_numpy()[order]
        for term, start, end in zip(terms.tolist(), starts, [*starts[1:], len(order)]):
            for row in askers.get(term, ()):
                scores[row, places[start:end]] += parts[start:end]
        kept_docs, kept_scores, best = [], [], []
        for row, (rest, floor) in enumerate(zip(bundles["rest"].to_pylist(), bundles["floor"].to_pylist())):
            mine = scores[row]
            top = np.sort(np.partition(mine, -k)[-k:] if len(mine) > k else mine)[::-1]
            floor = max(floor, top[-1]) if len(top) == k else floor
            least = max(floor - rest[owner], 1)
            keep = np.flatnonzero(mine >= least)
            kept_docs.append(docs[keep])
            kept_scores.append(mine[keep])
            best.append(top[top > 0])
        lists = {"docs": kept_docs, "scores": kept_scores, "best": best}
        return pa.table({name: pa.array(lists[name], pa.list_(pa.int64())) if name in lists else bundles[name]
                         for name in (f.split()[0] for f in BUNDLE_DDL.split(", "))})

    return add


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each item, by the terms they share.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. A null text has no
    terms. Repeated rows of either are ranked as rows of their own. Terms are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z in lower case. A term's weight falls with the number of documents that
    hold it, and its share of a document rises with its uses and falls with the document's length.

    Returns (item_id, rank, doc_id, score) for scores above 0; equal scores are ordered by doc_id.
    Items without a matching document, and empty tables, give no rows.
    """
    asked = materialize(items.select("item_id", whole_text().alias("text"), F.monotonically_increasing_id().alias("item")), "items")
    pairs = materialize(item_terms(asked.select("item", "text")), "item-terms")
    terms = pairs.select("term").distinct()
    read = materialize(document_terms(docs, terms).withColumn("doc", F.monotonically_increasing_id()), "document-terms")
    parts, numbered, n_docs = _postings(read, terms)
    blocks = max(-(-(n_docs or 0) // DOCS_PER_BLOCK), docs.sparkSession.sparkContext.defaultParallelism)
    groups = -(-asked.count() // ITEMS_PER_GROUP)
    block = F.pmod(F.xxhash64("doc"), F.lit(blocks))
    owned = F.struct("term_no", "owner", "most")
    after = lambda s: F.aggregate("all", F.lit(0).cast("long"), lambda t, x: t + F.when(x["owner"] > s, x["most"]).otherwise(0))
    bundles = (pairs.join(numbered, "term").groupBy("item").agg(F.collect_list(owned).alias("all"))
               .select(F.pmod(F.xxhash64("item"), F.lit(groups or 1)).alias("items"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "item",
                       F.col("all.term_no").alias("terms"), F.col("all.owner").alias("owners"),
                       F.array(*[after(s) for s in range(STAGES)]).alias("rest"),
                       *[F.array().cast("array<long>").alias(c) for c in ("docs", "scores", "best")]))
    for owner in range(STAGES):
        place = Window.partitionBy("item").orderBy(F.col("value").desc())
        floors = (bundles.select("item", F.explode("best").alias("value")).withColumn("place", F.row_number().over(place))
                  .where(F.col("place") <= k).where(F.col("place") == k).select("item", F.col("value").alias("floor")))
        carried = bundles.join(floors, "item", "left").withColumn("floor", F.coalesce("floor", F.lit(0).cast("long")))
        here = parts.where(F.col("owner") == owner).select(
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(groups, 1) - 1).cast("long"))).alias("items"), block.alias("block"),
            "doc", "term_no", "part")
        bundles = materialize(carried.groupBy("items", "block").cogroup(here.groupBy("items", "block"))
                              .applyInArrow(_stage(owner, k), BUNDLE_DDL), f"search-stage-{owner}")
    hits = bundles.select("item", F.inline(F.arrays_zip(F.col("docs").alias("doc"), F.col("scores").alias("score"))))
    # Ties for the last place stay in until doc_id decides between them.
    near = hits.withColumn("place", F.rank().over(Window.partitionBy("item").orderBy(F.col("score").desc()))).where(F.col("place") <= k)
    named = near.join(read.select("doc", "doc_id"), "doc").join(asked.select("item", "item_id"), "item")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id", "doc"))
    return (named.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that each item of ``benchmark`` shares most with."""
    return search(read_documents(spark, tables), read_documents(spark, tables, "benchmark"))
