"""Benchmark passages in training texts, by spaced seeds.

A spaced seed hashes some words of a window and ignores the others, so a passage is still found
when words at the ignored places were replaced. The seeds of all benchmark items are joined with
those of the training texts. Each hit fixes how text and item line up; along that line the words
are compared one by one, and the longest stretch that mostly agrees is the overlap.

Everything is built-in column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import read_documents, spread_scan, whole_text
from rivulet.operators.broadcast import broadcast_if_small

#: Windows of nine words; those at 1 are hashed, those at 0 may differ.
SEEDS = ("110101011", "101100111")


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, without case and punctuation."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def seeds_at(words: str) -> Column:
    """(at, seed) for every mask at every window of the array column ``words``."""
    span = len(SEEDS[0])
    starts = F.when(F.size(words) >= span, F.sequence(F.lit(0), F.size(words) - span)).otherwise(
        F.array().cast("array<int>"))

    def hashed(at: Column, k: int) -> Column:
        return F.xxhash64(F.lit(k), *[F.get(words, at + i) for i, kept in enumerate(SEEDS[k]) if kept == "1"])

    return F.flatten(F.transform(starts, lambda at: F.array(*[
        F.struct(at.alias("at"), hashed(at, k).alias("seed")) for k in range(len(SEEDS))])))


def agreement(text: Column, item: Column, shift: Column) -> Column:
    """(matched, first, last) of the best stretch of equal words when item word 0 lies at text
    word ``shift``: a match counts 1, a difference -2, and a stretch ends when it falls to 0."""
    start = F.greatest(shift, F.lit(0))
    length = F.greatest(F.lit(0), F.least(F.size(text), shift + F.size(item)) - start)
    same = F.zip_with(F.slice(text, start + 1, length), F.slice(item, start - shift + 1, length), lambda a, b: a == b)
    first = F.struct(*[F.lit(0).alias(n) for n in ("at", "score", "matched", "since", "best", "first", "last")])

    def step(s: Column, match: Column) -> Column:
        score = F.greatest(F.lit(0), s["score"] + F.when(match, 1).otherwise(-2))
        since = F.when(s["score"] == 0, s["at"]).otherwise(s["since"])
        matched = F.when(score == 0, 0).otherwise(F.when(s["score"] == 0, 0).otherwise(s["matched"]) + match.cast("int"))
        better = match & (matched > s["best"])
        return F.struct((s["at"] + 1).alias("at"), score.alias("score"), matched.alias("matched"), since.alias("since"),
                        F.when(better, matched).otherwise(s["best"]).alias("best"),
                        F.when(better, since).otherwise(s["first"]).alias("first"),
                        F.when(better, s["at"]).otherwise(s["last"]).alias("last"))

    return F.aggregate(same, first, step, lambda s: F.struct(
        s["best"].alias("matched"), (start + s["first"]).alias("first"), (start + s["last"]).alias("last")))


def benchmark_overlaps(docs: DataFrame, items: DataFrame, least_words: int = 10) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text) with ``items`` (item_id, text).

    One row for each distinct text of a doc_id and item that share a stretch with at least
    ``least_words`` equal words, few of them replaced: doc_id, text_hash (xxhash64 of the text),
    item_id, matched, item_words, first_word and last_word in the document. Repeated rows give
    one result; null or short texts and empty tables give none; other columns are ignored.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    scanned = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes(F.col("text")).alias("words"))
    bench = items.select("item_id", word_hashes(whole_text()).alias("item")).where(F.size("item") >= least_words).distinct()
    bench, _ = broadcast_if_small(bench)
    seeds, _ = broadcast_if_small(
        bench.select("item_id", F.explode(seeds_at("item")).alias("s"))
        .groupBy(F.col("s.seed").alias("seed")).agg(F.collect_set(F.struct("item_id", F.col("s.at").alias("item_at"))).alias("places")))
    hits = (scanned.select("doc_id", "text_hash", F.explode(seeds_at("words")).alias("s"))
            .select("doc_id", "text_hash", F.col("s.at").alias("at"), F.col("s.seed").alias("seed"))
            .join(seeds, "seed").select("doc_id", "text_hash", "at", F.explode("places").alias("p"))
            .select("doc_id", "text_hash", "p.item_id", (F.col("at") - F.col("p.item_at")).alias("shift")).distinct())
    # Few texts have hits: only those are read again, and all places of a text stay in rows.
    hits, _ = broadcast_if_small(hits)
    same = F.col("t.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("t.text_hash") == F.col("h.text_hash"))
    lined_up = (texts.withColumn("text_hash", F.xxhash64("text")).alias("t").join(hits.alias("h"), same)
                .select("t.doc_id", "t.text_hash", "t.text", "h.item_id", "h.shift").join(bench, "item_id"))
    found = lined_up.select("doc_id", "text_hash", "item_id", F.size("item").alias("item_words"),
                            agreement(word_hashes(F.col("text")), F.col("item"), F.col("shift")).alias("a"))
    best = found.where(F.col("a.matched") >= least_words).groupBy("doc_id", "text_hash", "item_id", "item_words").agg(F.max("a").alias("a"))
    return best.select("doc_id", "text_hash", "item_id", F.col("a.matched").alias("matched"), "item_words",
                       F.col("a.first").alias("first_word"), F.col("a.last").alias("last_word"))


def without_benchmark_texts(docs: DataFrame, items: DataFrame, least_words: int = 10) -> DataFrame:
    """``docs`` without the rows that overlap a benchmark item; all other rows stay as they are."""
    found, _ = broadcast_if_small(benchmark_overlaps(docs, items, least_words).select("doc_id", "text_hash").distinct())
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(whole_text()) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a passage of ``benchmark``, with the item and the overlap."""
    docs = spread_scan(read_documents(spark, tables).select("doc_id", "text"))
    return benchmark_overlaps(docs, read_documents(spark, tables, "benchmark"))
