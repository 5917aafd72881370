"""Toxicity by two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models of the characters within words: a character is predicted from up to
five before it. Each class has its own counts of the longest sequences. What a class has rarely
seen falls back on shorter contexts, which both classes share and which count the different
characters seen before a sequence instead of its occurrences. An insult, its inflections and its
misspellings therefore look toxic together, while words unknown to either class say nothing.

A text's evidence is the difference of the two log-likelihoods, normalised by length: over the
whole text, and over its most telling words, so a few insults in a long text still count. A
logistic regression turns both into a score from 0 to 1.

The models are tables that Spark builds from every labelled training text, with no sequence left
out. While they have at most ``MOST_SENT`` rows, the tasks get them as sorted arrays of 16 bytes a
row. Larger ones are joined with the different words of the texts instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from rivulet.llm.texts import read_documents, spread_scan, whole_text
from rivulet.operators.broadcast import broadcast_if_small, materialize

ORDER = 6
DISCOUNT = 0.75
#: The chance of each character before anything is counted.
LEAST_CHANCE = 0.001
#: The most rows of a model that are sent to the tasks.
MOST_SENT = 8_000_000
#: How many of a text's most telling words are averaged, besides all of them.
PEAKS = (1, 3, 8)
FOLDS = 5
#: Characters that are worked on at a time, however long a word is.
CODES_AT_ONCE = 1 << 20


def words_in(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lower-case words of all ``texts`` in one array, and where those of each text start and end."""
    split = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+")
    words, ends = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    # Only the first and the last piece of a text can be empty.
    gaps = np.append(pc.equal(words, "").to_numpy(zero_copy_only=False), True)
    starts = ends[:-1] + gaps[ends[:-1]]
    return words, starts, np.maximum(ends[1:] - gaps[ends[1:] - 1], starts)


def sequence_counts(rows: DataFrame) -> DataFrame:
    """Counts (toxic, chars, n) of each character in the words of ``rows`` (toxic, text) together
    with the up to ORDER - 1 characters before it; a word starts with ``^`` and ends with ``$``.

    Each task sums up what it has read before anything is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (0, 1):
                counts = words_in(batch["text"].filter(pc.equal(batch["toxic"], toxic)))[0].value_counts()
                seen: dict[str, int] = {}
                for word, n in zip(counts.field("values").to_pylist(), counts.field("counts").to_pylist()):
                    if word:
                        word = f"^{word}$"
                        for end in range(2, len(word) + 1):
                            chars = word[max(0, end - ORDER):end]
                            seen[chars] = seen.get(chars, 0) + n
                if seen:
                    yield pa.RecordBatch.from_pydict({
                        "toxic": pa.array([toxic] * len(seen), pa.int32()), "chars": pa.array(list(seen), pa.string()),
                        "n": pa.array(list(seen.values()), pa.int64())})

    return (rows.select("toxic", "text").mapInArrow(run, "toxic int, chars string, n long")
            .groupBy("toxic", "chars").agg(F.sum("n").alias("n")))


CONTEXT = "left(chars, length(chars) - 1)"
SHORTER = "substring(chars, 2)"


def shared_chances(sequences: DataFrame) -> DataFrame:
    """The chance (chars, chance) of the last of ``chars`` after the others, in texts of any class.

    Covers every ending of ``sequences`` (chars) that is shorter than the sequence. A sequence
    counts once for each different character seen before it.
    """
    endings = sequences.select(F.explode(F.expr("transform(sequence(1, length(chars)), i -> substring(chars, i))")).alias("chars"))
    before = endings.distinct().where("length(chars) > 1").groupBy(F.expr(SHORTER).alias("chars")).agg(F.count("*").alias("n"))
    same = Window.partitionBy(F.expr(CONTEXT))
    shares = materialize(before.select(
        "chars", ((F.col("n") - DISCOUNT) / F.sum("n").over(same)).alias("own"),
        (DISCOUNT * F.count("*").over(same) / F.sum("n").over(same)).alias("left_over")), "shared-sequences")
    found = materialize(shares.where("length(chars) = 1")
                        .select("chars", (F.col("own") + F.col("left_over") * LEAST_CHANCE).alias("chance")), "chances")
    every = found
    for length in range(2, ORDER):
        found = materialize(shares.where(F.length("chars") == length).withColumn("shorter", F.expr(SHORTER))
                            .join(found.select(F.col("chars").alias("shorter"), "chance"), "shorter")
                            .select("chars", (F.col("own") + F.col("left_over") * F.col("chance")).alias("chance")), "chances")
        every = every.union(found)
    return every


def fit_models(rows: DataFrame) -> DataFrame:
    """What each sequence says about the class of a text, learnt from ``rows`` (toxic, text).

    With ``is_context`` false, ``value`` is the log-likelihood of the last of ``chars`` in toxic
    texts less that in ordinary ones. With ``is_context`` true it is this difference for any
    character that neither class has seen after ``chars``. After other contexts it is 0.
    """
    counts = materialize(sequence_counts(rows), "sequence-counts")
    by_class = counts.groupBy("chars").agg(*(F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)))
    same = Window.partitionBy("context")
    totals = by_class.withColumn("context", F.expr(CONTEXT)).select(
        "*", *(F.sum(f"n{k}").over(same).alias(f"total{k}") for k in (0, 1)),
        *(F.sum((F.col(f"n{k}") > 0).cast("long")).over(same).alias(f"different{k}") for k in (0, 1)))
    left = [F.when(F.col(f"total{k}") > 0, DISCOUNT * F.col(f"different{k}") / F.col(f"total{k}")).otherwise(1.0) for k in (0, 1)]
    own = [F.when(F.col(f"n{k}") > 0, (F.col(f"n{k}") - DISCOUNT) / F.col(f"total{k}")).otherwise(0.0) for k in (0, 1)]
    chances = shared_chances(by_class.select("chars")).select(F.col("chars").alias("shorter"), "chance")
    known = totals.withColumn("shorter", F.expr(SHORTER)).join(chances, "shorter").select(
        "chars", F.lit(False).alias("is_context"),
        F.log((own[1] + left[1] * F.col("chance")) / (own[0] + left[0] * F.col("chance"))).alias("value"))
    contexts = totals.groupBy(F.col("context").alias("chars")).agg(F.first(F.log(left[1] / left[0])).alias("value"))
    return materialize(with_keys(known.union(contexts.select("chars", F.lit(True), "value"))), "models")


def mix(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The keys of sequences that go on with the characters ``codes``; code 0 adds nothing."""
    longer = (keys ^ codes) * np.uint64(0x9E3779B97F4A7C15)
    return np.where(codes > 0, longer ^ (longer >> np.uint64(29)), keys)


def sequence_keys(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each character of ``words``: the word's position in the list, the 64-bit key of the up
    to ORDER - 1 characters before it, and that of the same with itself."""
    gap = "\0" * (ORDER - 1)
    codes = np.frombuffer((gap + gap.join(words)).encode("utf-32-le"), np.uint32)
    word = -1
    for at in range(0, len(codes) - len(gap), CODES_AT_ONCE):
        part = codes[at:at + CODES_AT_ONCE + len(gap)].astype(np.uint64)
        last, before = part[len(gap):], part[len(gap) - 1:-1]
        context = np.zeros(len(last), np.uint64)
        for k in range(len(gap)):
            context = mix(context, part[k:k + len(last)])
        position = word + np.cumsum((last > 0) & (before == 0))
        word = int(position[-1])
        inside = last > 0
        yield position[inside], context[inside].view(np.int64), mix(context, last)[inside].view(np.int64)


def with_keys(models: DataFrame) -> DataFrame:
    """Replace ``chars`` by ``key``, as :func:`sequence_keys` makes it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, np.int64)
            for position, _, whole in sequence_keys(batch["chars"].to_pylist()):
                ends = np.append(position[1:] != position[:-1], True)
                keys[position[ends]] = whole[ends]
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch["is_context"], batch["value"]],
                                             names=["key", "is_context", "value"])

    return models.mapInArrow(run, "key long, is_context boolean, value double")


class SentModels:
    """Models small enough for every task, as sorted keys and their values."""

    def __init__(self, models: DataFrame):
        rows = models.toArrow()
        self.tables = []
        for is_context in (False, True):
            part = rows.filter(pc.equal(rows["is_context"], is_context)).sort_by("key")
            # The last entry only keeps a search beyond the greatest key inside the table.
            self.tables.append((np.append(part["key"].to_numpy(), np.iinfo(np.int64).max), np.append(part["value"].to_numpy(), 0.0)))

    def word_evidence(self, words: list[str]) -> np.ndarray:
        """The log-likelihood of each word in toxic texts less that in ordinary ones."""
        total = np.zeros(len(words))
        (known, values), (contexts, left_over) = self.tables
        for position, context, whole in sequence_keys([f"^{word}$" for word in words]):
            at = np.searchsorted(known, whole)
            found = values[at]
            new = np.flatnonzero(known[at] != whole)
            after = np.searchsorted(contexts, context[new])
            found[new] = np.where(contexts[after] == context[new], left_over[after], 0.0)
            total += np.bincount(position, found, len(words))
        return total

    def features(self, texts: pa.Array) -> list[list[float]]:
        """For each text the mean evidence over all words, and over the most telling ones."""
        words, starts, ends = words_in(texts)
        coded = words.dictionary_encode()
        evidence = self.word_evidence(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        found = []
        for start, end in zip(starts.tolist(), ends.tolist()):
            each = evidence[start:end]
            if not len(each):
                found.append([0.0] * (1 + len(PEAKS)))
                continue
            top = np.sort(np.partition(each, -PEAKS[-1])[-PEAKS[-1]:] if len(each) > PEAKS[-1] else each)[::-1]
            found.append([float(each.mean()), *(float(top[:k].sum() / k) for k in PEAKS)])
        return found


def features_by_join(texts: DataFrame, models: DataFrame) -> DataFrame:
    """The features (digest, features) of ``texts`` (digest, text) that have words, for models of any size.

    Texts with the same digest are the same text. Only their different words are joined with the
    models, so a frequent word costs one row a text.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"]):
                counts = words_in(pa.array([text.as_py()], pa.string()))[0].value_counts()
                counts = counts.filter(pc.not_equal(counts.field("values"), ""))
                yield pa.RecordBatch.from_arrays([pa.repeat(digest, len(counts)), counts.field("values"), counts.field("counts")],
                                                 names=["digest", "word", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                words = batch["word"].slice(at, 1024)
                for position, context, whole in sequence_keys([f"^{word}$" for word in words.to_pylist()]):
                    yield pa.RecordBatch.from_arrays([words.take(pa.array(position)), pa.array(context), pa.array(whole)],
                                                     names=["word", "context", "whole"])

    words = materialize(texts.mapInArrow(split, "digest string, word string, n long").dropDuplicates(["digest", "word"]), "text-words")
    known = models.where("not is_context").select(F.col("key").alias("whole"), F.col("value").alias("known"))
    contexts = models.where("is_context").select(F.col("key").alias("context"), F.col("value").alias("left_over"))
    spelt = (words.select("word").distinct().mapInArrow(spell, "word string, context long, whole long")
             .groupBy("word", "context", "whole").agg(F.count("*").alias("times")))
    evidence = (spelt.join(known, "whole", "left").join(contexts, "context", "left")
                .groupBy("word").agg(F.sum(F.col("times") * F.coalesce("known", "left_over", F.lit(0.0))).alias("evidence")))
    judged = materialize(words.join(evidence, "word"), "judged-words")
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc("evidence"), "word"))
    most = judged.withColumn("place", place).where(F.col("place") <= PEAKS[-1]).groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("evidence", F.least("n", F.lit(PEAKS[-1])).cast("int").alias("times"))), asc=False).alias("most"))
    each = F.flatten(F.transform("most", lambda w: F.array_repeat(w["evidence"], w["times"])))
    peaks = [F.aggregate(F.slice(each, 1, k), F.lit(0.0), lambda a, b: a + b) / k for k in PEAKS]
    means = judged.groupBy("digest").agg((F.sum(F.col("n") * F.col("evidence")) / F.sum("n")).alias("mean"))
    return means.join(most, "digest").select("digest", F.array("mean", *peaks).alias("features"))


def with_features(docs: DataFrame, models: DataFrame, column: str = "text", most_sent: int = MOST_SENT) -> DataFrame:
    """Replace the text by ``features``; ``models`` is a result of :func:`fit_models`.

    A text inside a struct, ``column`` being ``struct.field``, is read from there, and the struct stays.
    """
    source, _, field = column.partition(".")
    kept = [f for f in docs.schema if f.name != "features" and (field or f.name != source)]
    names = [f.name for f in kept]
    if models.count() > most_sent:
        digested = docs.withColumn("digest", F.sha2(whole_text(column).cast("binary"), 256))
        found = materialize(features_by_join(digested.select("digest", whole_text(column).alias("text")), models), "features")
        nothing = F.array(*[F.lit(0.0)] * (1 + len(PEAKS)))
        return digested.join(found.withColumnRenamed("features", "found"), "digest", "left").select(
            *names, F.coalesce("found", nothing).alias("features"))
    sent = docs.sparkSession.sparkContext.broadcast(SentModels(models))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                texts = pc.struct_field(some[source], field) if field else some[source]
                found = pa.array(own.features(texts), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(some[n] for n in names), found],
                                                 names=[*names, "features"])

    return docs.select(*names, *([] if field else [source])).mapInArrow(run, StructType([*kept, StructField("features", ArrayType(DoubleType()))]))


def fold_of(doc_id: Column) -> Column:
    """Which of FOLDS parts a document belongs to; part 0 is never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def score_toxicity(docs: DataFrame, labels: DataFrame, column: str = "text") -> DataFrame:
    """Add ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to ``docs``.

    Learns from the rows of ``labels`` (doc_id, toxic) whose document isn't held out. The last
    part of the training documents fits the regression, the others the language models, so the
    regression sees evidence as new texts give it. Only the text is an input of a score; null and
    empty texts are scored like texts without evidence. Without labels of both classes every
    score is the share of toxic labels, or 0. The result has no text column.
    """
    marks, _ = broadcast_if_small(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                                  .withColumn("fold", fold_of(F.col("doc_id"))).where("fold != 0"))
    taught = docs.select("doc_id", whole_text(column).alias("text")).join(marks, "doc_id")
    models = fit_models(taught.where(F.col("fold") < FOLDS - 1))
    examples = materialize(with_features(taught.where(F.col("fold") == FOLDS - 1).select("toxic", "text"), models), "examples")
    by_class = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(by_class) == 2:
        fitted = LogisticRegression(featuresCol="x", labelCol="toxic", regParam=1e-3, maxIter=50).fit(
            examples.select("toxic", array_to_vector("features").alias("x")))
        weights, bias = fitted.coefficients.tolist(), fitted.intercept
        total = sum((F.col("features")[k] * w for k, w in enumerate(weights)), F.lit(bias))
        score = 1 / (1 + F.exp(-total))
    else:
        score = F.lit(float(1 in by_class))
    plain = docs.drop(*[c for c in docs.columns if c.lower() in ("held_out", "score", "predicted")])
    return (with_features(plain, models, column).withColumn("held_out", fold_of(F.col("doc_id")) == 0)
            .withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("features"))


def without_toxic_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; the others stay as they are."""
    carried = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return score_toxicity(carried, labels, "row.text").where("predicted = 0").select("row.*")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spread_scan(read_documents(spark, tables).select("doc_id", "text"))
    return score_toxicity(docs, read_documents(spark, tables, "labels"))
