"""How far the vocabularies of text sources lie apart, and which words set a source apart.

Words are counted per (language, source) inside the tasks that read the texts and written once.
From there on only 64-bit digests of the words are shuffled. The strings come back twice, both times
for the few words that are kept: their least and greatest string show whether two words share a
digest, in which case the digest is split by word, and the words of the final report are named.

Every source's word rates are smoothed and scaled to a billion, so all arithmetic is on whole
numbers: ``rate = 1 + floor(10^9 * (count + 2) / (total + 2 * words))``.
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

COUNTS_DDL = "lang string, source string, term string, n long, docs long"
MOST_ENTRIES = 400_000  # counted words held by a task before it writes them out
SOURCES_AT_ONCE = 512   # sources compared with all others in one accumulator

# Bytes as word characters: A-Z become lower case, other ASCII characters separate words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each word, added up per task.

    A null text, language or source is read as the empty string. Every group that a task meets
    also gives a row without a term, so groups without words are known too.
    """
    out = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, docs_with) in seen.items():
                terms = list(uses)
                size = len(terms) + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * size), pa.array([source] * size),
                    pa.array([*terms, None], pa.binary()).cast(pa.string()),
                    pa.array([*uses.values(), 0], pa.int64()),
                    pa.array([*(docs_with[t] for t in terms), 0], pa.int64())], schema=out)
            seen.clear()

        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                uses, docs_with = seen.setdefault((lang, source), (Counter(), Counter()))
                found = Counter(text.as_py().translate(LETTERS).split())
                uses.update(found)
                docs_with.update(found.keys())
            if sum(len(uses) for uses, _ in seen.values()) > MOST_ENTRIES:
                yield from flush()
        yield from flush()

    plain = docs.select(*[whole_text(c).alias(c) for c in ("lang", "source", "text")])
    return spread_scan(plain).mapInArrow(run, COUNTS_DDL)


def _digest(term: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(term), 64 - bits)


def _by_source(rows: DataFrame, key: list[str], least_docs: int) -> DataFrame:
    """One row per language and key in at least ``least_docs`` documents, with its count per source.

    Rows are dealt out once, by language and key; both groupings then happen where they lie.
    """
    dealt = rows.repartition("lang", *key)
    per_source = dealt.groupBy("lang", *key, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (per_source.groupBy("lang", *key)
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def kept_terms(counted: DataFrame, least_docs: int = 10, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The words in at least ``least_docs`` documents of a language, and their spelling.

    Returns (lang, digest, part, counts), where counts lists (source, n), and (digest, part, term).
    ``part`` is 0 unless several words share a digest; then it numbers them.
    """
    words = counted.where(F.col("term").isNotNull()).withColumn("digest", _digest(F.col("term"), digest_bits))
    kept = materialize(_by_source(words, ["digest"], least_docs), "terms")
    digests = kept.select("digest").distinct()
    spelled = materialize(words.join(digests, "digest", "left_semi").groupBy("digest")
                          .agg(F.min("term").alias("term"), F.max("term").alias("last")), "spelled")
    shared = spelled.where(F.col("term") != F.col("last")).select("digest")
    plain = spelled.where(F.col("term") == F.col("last")).select("digest", F.lit(0).alias("part"), "term")
    if shared.isEmpty():
        return kept.select("lang", "digest", F.lit(0).alias("part"), "counts"), plain
    clashing = words.join(shared, "digest", "left_semi")
    number = F.row_number().over(Window.partitionBy("digest").orderBy("term"))
    split = materialize(clashing.select("digest", "term").distinct().select("digest", number.alias("part"), "term"),
                        "split")
    apart = _by_source(clashing.join(split, ["digest", "term"]), ["digest", "part"], least_docs)
    whole = kept.join(shared, "digest", "left_anti").select("lang", "digest", F.lit(0).alias("part"), "counts")
    return materialize(whole.unionByName(apart), "terms"), plain.unionByName(split)


def _rate(n: Column, total: Column, words: Column) -> Column:
    """``1 + floor(10^9 * (n + 2) / (total + 2 * words))`` in whole numbers of any size."""
    wide = "decimal(20,0)"
    part = F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 2).cast(wide),
                           (total + words * 2).cast(wide))
    return part + 1


def _gap(p: Column, q: Column) -> Column:
    """``floor((p - q)^2 / (p + q))``; rates stay below about 10^9, so the square fits a long."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def group_rates(groups: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rates of every source for the words it uses, and its totals.

    Returns (lang, source, digest, part, n, p, q), q being the rate in the whole language, and
    (lang, source, words, total, unused) with the rate ``unused`` of a word that the source lacks.
    """
    uses = kept.select("lang", "digest", "part", F.inline("counts"))
    words = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("words"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    sizes = (groups.join(totals, ["lang", "source"], "left").join(words, "lang", "left")
             .select("lang", "source", F.coalesce("words", zero).alias("words"), F.coalesce("total", zero).alias("total")))
    sizes = materialize(sizes.withColumn("unused", F.when(F.col("words") > 0,
                                                          _rate(zero, F.col("total"), F.col("words")))), "sources")
    langs = sizes.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    together = F.aggregate("counts", zero, lambda total, c: total + c["n"])
    rates = (kept.select("lang", "digest", "part", together.alias("lang_n"), F.inline("counts"))
             .join(sizes, ["lang", "source"]).join(langs, "lang")
             .select("lang", "source", "digest", "part", "n",
                     _rate(F.col("n"), F.col("total"), F.col("words")).alias("p"),
                     _rate(F.col("lang_n"), F.col("lang_total"), F.col("words")).alias("q")))
    return materialize(rates, "rates"), sizes


def source_gaps(rates: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value): each source's summed gap to every other source of its language.

    Each task adds the gaps of its words up in a block of sources by all sources, and only these
    sums leave it. Sources without words in common still differ by the rates of unused words.
    """
    order = Window.partitionBy("lang").orderBy("source")
    numbered = materialize(sizes.withColumn("at", F.row_number().over(order) - 1), "numbered")
    unused = numbered.where(F.col("words") > 0).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("at", "unused"))).alias("sources"))
    rows = (rates.join(numbered.select("lang", "source", "at"), ["lang", "source"])
            .groupBy("lang", "digest", "part").agg(F.collect_list("at").alias("at"), F.collect_list("p").alias("p"))
            .join(unused.select("lang", F.col("sources.unused").alias("unused")), "lang"))
    block = F.explode(F.sequence(F.lit(0), F.call_function("div", F.size("unused") - 1, F.lit(SOURCES_AT_ONCE)).cast("int")))
    tiles = rows.select("lang", block.alias("block"), "at", "p", "unused").sortWithinPartitions("lang", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums, first = None, None, 0

        def flush() -> pa.RecordBatch:
            a, b = np.indices(sums.shape)
            return pa.RecordBatch.from_arrays([pa.array([now[0]] * sums.size), pa.array(a.ravel() + first, pa.int32()),
                                               pa.array(b.ravel(), pa.int32()), pa.array(sums.ravel())],
                                              names=["lang", "a", "b", "value"])

        for batch in batches:
            for lang, tile, at, p, rest in zip(*(c.to_pylist() if i < 2 else c for i, c in enumerate(batch.columns))):
                rates_here = rest.values.to_numpy().copy()
                rates_here[at.values.to_numpy()] = p.values.to_numpy()
                if (lang, tile) != now:
                    if now is not None:
                        yield flush()
                    now, first = (lang, tile), tile * SOURCES_AT_ONCE
                    sums = np.zeros((min(SOURCES_AT_ONCE, len(rates_here) - first), len(rates_here)), np.int64)
                mine = rates_here[first:first + len(sums), None]
                sums += (mine - rates_here) ** 2 // (mine + rates_here)
        if now is not None:
            yield flush()

    sums = tiles.mapInArrow(run, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    mine = numbered.select("lang", "source", F.col("at").alias("a"))
    other = numbered.select("lang", F.col("source").alias("item"), F.col("at").alias("b"))
    return (mine.join(other, "lang").where(F.col("a") != F.col("b")).join(sums, ["lang", "a", "b"], "left")
            .select("lang", "source", "item", F.coalesce("value", F.lit(0)).cast("long").alias("value")))


def telling_terms(rates: DataFrame, spelled: DataFrame, most: int = 10) -> DataFrame:
    """(lang, source, item, value, rank): the ``most`` words a source uses more than its language does.

    Words are ranked by digest first, with all that tie for the last place; only these are spelled out.
    """
    group = Window.partitionBy("lang", "source")
    raised = rates.where(F.col("p") > F.col("q")).select("lang", "source", "digest", "part",
                                                         _gap(F.col("p"), F.col("q")).alias("value"))
    leading = raised.withColumn("place", F.rank().over(group.orderBy(F.col("value").desc()))).where(F.col("place") <= most)
    named = leading.join(spelled, ["digest", "part"]).select("lang", "source", F.col("term").alias("item"), "value")
    rank = F.row_number().over(group.orderBy(F.col("value").desc(), "item"))
    return named.withColumn("rank", rank).where(F.col("rank") <= most)


def source_divergence(docs: DataFrame, least_docs: int = 10, most_terms: int = 10, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by their words.

    ``docs`` has the columns lang, source and text; others are ignored. A source is a pair of
    language and source name, and null counts as the empty string in all three. Words are runs of
    letters and non-ASCII characters with A-Z in lower case. Repeated rows count every time. Only words in at least
    ``least_docs`` documents of a language take part.

    Returns (lang, source, part, item, value, rank). Rows of part ``pair`` give the gap to each
    other source of the language, widest first; it is 0 when no word of the language is kept. Rows
    of part ``term`` give up to ``most_terms`` words that are more frequent in the source than in
    its language. Equal values are ordered by item. An empty table gives no rows.
    """
    counted = materialize(count_terms(docs), "counted-terms")
    groups = counted.where(F.col("term").isNull()).select("lang", "source").distinct()
    kept, spelled = kept_terms(counted, least_docs, digest_bits)
    rates, sizes = group_rates(groups, kept)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = source_gaps(rates, sizes).withColumn("rank", F.row_number().over(order))
    parts = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.col("rank").cast("int").alias("rank"))
             for part, rows in (("pair", pairs), ("term", telling_terms(rates, spelled, most_terms)))]
    return parts[0].unionByName(parts[1])


def diverging_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The sources of ``documents`` compared with each other and with their language."""
    return source_divergence(read_documents(spark, tables))
