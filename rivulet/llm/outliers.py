"""Quality rules that fit themselves: robust multivariate outliers per language and source.

Each text becomes a few transformed statistics (word length, symbols, punctuation, capitals,
repeated words and lines). For every language and source the minimum covariance determinant
estimate, a mean and covariance of the most central three quarters of its documents, says what
is usual there. Texts at a large Mahalanobis distance from it are rejected, so one rule fits
sources that differ, and junk in a source doesn't shift its own standard.

Everything is built-in column expressions; the estimates are small grouped aggregates.
"""

from __future__ import annotations

import math
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import read_documents, spread_scan, whole_text
from rivulet.operators.broadcast import broadcast_if_small, materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Standard deviations below which a statistic counts as constant, in the order of ``traits``.
LEAST_SPREAD = [0.08, 0.2, 0.2, 0.2, 0.08, 0.1, 0.08]


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda reads it many times."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that the text holds twice or more."""
    def covered(rows: Column) -> Column:
        again = F.filter(rows, lambda x, i: (x["h"] == F.get(rows, i - 1)["h"]) | (x["h"] == F.get(rows, i + 1)["h"]))
        starts = F.array_sort(F.transform(again, lambda x: x["at"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    def count(hashes: Column) -> Column:
        windows = F.transform(F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda h, i: F.xxhash64(
            h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
            let(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), covered)))

    return F.when(F.size(words) < WINDOW, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), count)).cast("long")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add the counts that the rules use; null texts count as empty.

    n_words, word_chars, n_symbols, n_marks (punctuation), n_capitals, n_lines and n_dup_lines
    (lines with a word, and those equal to an earlier one), n_repeat_words, n_echoes (words equal
    to the one before).
    """
    text = whole_text(column)
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    return (docs.withColumn("__words", words_of(text)).withColumn("__lines", lines)
            .select(*docs.columns, F.size("__words").cast("long").alias("n_words"),
                    F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
                    count_of(text, SYMBOLS).alias("n_symbols"), count_of(text, ".,;:!?").alias("n_marks"),
                    count_of(text, ascii_uppercase).alias("n_capitals"), F.size("__lines").cast("long").alias("n_lines"),
                    (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("__words")).alias("n_repeat_words"),
                    F.size(F.filter("__words", lambda w, i: w == F.get("__words", i - 1))).cast("long").alias("n_echoes")))


def traits() -> list[Column]:
    """The transformed statistics. Shares are smoothed, so short texts aren't extreme by chance."""
    chars = F.col("word_chars") + 100

    def share(name: str) -> Column:
        return F.log1p(100 * F.col(name) / chars)

    return [F.log((F.col("word_chars") + 50) / (F.col("n_words") + 10)), share("n_symbols"), share("n_marks"),
            share("n_capitals"), F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 10)),
            F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)), F.sqrt(F.col("n_echoes") / (F.col("n_words") + 10))]


def chi2_below(x: float, k: float) -> float:
    """The chi-square distribution function with ``k`` degrees of freedom."""
    term = total = 1 / (k / 2)
    n = k / 2
    while term > total * 1e-15:
        n += 1
        term *= x / 2 / n
        total += term
    return total * math.exp(-x / 2 + k / 2 * math.log(x / 2) - math.lgamma(k / 2)) if x > 0 else 0.0


def chi2_quantile(p: float, k: float) -> float:
    """The value that a chi-square variable stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_below(middle, k) < p else (low, middle)
    return high


def dot(a: Column, b: Column) -> Column:
    """Sum of products over the length of ``a``."""
    return F.aggregate(F.zip_with(a, F.slice(b, F.lit(1), F.size(a)), lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)


def grow(steps: Column, kind: str, entry) -> Column:
    """An array of ``kind`` built entry by entry, each from those before it."""
    return F.aggregate(steps, F.array().cast(f"array<{kind}>"), lambda done, k: F.concat(done, F.array(entry(done, k))))


def cholesky(cov: Column, size: int) -> Column:
    """Rows of the lower triangular factor of a covariance given as one array, row by row."""
    def row(above: Column, i: Column) -> Column:
        def entry(left: Column, j: Column) -> Column:
            value = F.get(cov, i * size + j)
            return F.when(i == j, F.sqrt(F.greatest(value - dot(left, left), F.lit(1e-6)))).otherwise(
                (value - dot(left, F.get(above, j))) / F.get(F.get(above, j), j))
        return grow(F.sequence(F.lit(0), i), "double", entry)

    return grow(F.sequence(F.lit(0), F.lit(size - 1)), "array<double>", row)


def with_factor(fits: DataFrame) -> DataFrame:
    """Replace ``cov`` by ``factor``, its Cholesky factor.

    The squares of LEAST_SPREAD are added to the variances, so it exists even where a
    statistic is constant in a group or a group has a single row.
    """
    d = len(LEAST_SPREAD)
    floor = F.array(*[F.lit(LEAST_SPREAD[i] ** 2 if i == j else 0.0) for i in range(d) for j in range(d)])
    cov = F.zip_with("cov", floor, lambda c, least: F.coalesce(c, F.lit(0.0)) + least)
    return fits.withColumn("cov", cov).select("group", "centre", cholesky(F.col("cov"), d).alias("factor"))


def with_distance(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of ``x`` to its group's fit."""
    side, _ = broadcast_if_small(fits)
    steps = F.sequence(F.lit(0), F.lit(len(LEAST_SPREAD) - 1))
    solved = grow(steps, "double", lambda z, i: (
        (F.get("x", i) - F.get("centre", i) - dot(z, F.get("factor", i))) / F.get(F.get("factor", i), i)))
    return (rows.join(side, "group").withColumn("distance", F.aggregate(solved, F.lit(0.0), lambda t, z: t + z * z))
            .drop("centre", "factor"))


def robust_distances(rows: DataFrame, central: float = 0.75, steps: int = 3) -> DataFrame:
    """Add ``distance`` to rows of (group, x): squared, and scaled like a chi-square variable.

    Starts from medians and quartile ranges. Each step then keeps the ``central`` share of a
    group that lies nearest to the last estimate and takes the mean and covariance of that
    share, which lowers the determinant until it settles.
    """
    d = len(LEAST_SPREAD)
    quartiles = [F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))) for i in range(d)]
    start = rows.groupBy("group").agg(*[q.alias(f"q{i}") for i, q in enumerate(quartiles)])
    variances = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) for i in range(d)]
    fits = with_factor(start.select(
        "group", F.array(*[F.col(f"q{i}")[1] for i in range(d)]).alias("centre"),
        F.array(*[variances[i] if i == j else F.lit(0.0) for i in range(d) for j in range(d)]).alias("cov")))
    for _ in range(steps):
        near = with_distance(rows, fits)
        limits, _ = broadcast_if_small(near.groupBy("group").agg(
            F.percentile_approx("distance", F.lit(central), F.lit(1000)).alias("limit")))
        fits = with_factor(near.join(limits, "group").where("distance <= limit").groupBy("group").agg(
            F.array(*[F.avg(F.col("x")[i]) for i in range(d)]).alias("centre"),
            F.array(*[F.covar_pop(F.col("x")[min(i, j)], F.col("x")[max(i, j)])
                      for i in range(d) for j in range(d)]).alias("cov")))
    # The central share of a normal sample has a smaller covariance than the whole, by this factor.
    shrunk = chi2_below(chi2_quantile(central, d), d + 2) / central
    return with_distance(rows, fits).withColumn("distance", F.col("distance") * shrunk)


def judge_quality(docs: DataFrame, column: str = "text", least_words: int = 20, most_repeated: int = 30,
                  tail: float = 1e-9, least_group: int = 200) -> DataFrame:
    """Statistics and verdict of every text: one row per row of ``docs``.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated`` percent of them
    in repeated windows. ``kept``: the others, unless their distance is so large that a share
    of ``tail`` of normal documents would reach it. Sources with fewer than ``least_group``
    documents in a language share one estimate for it. Null texts, languages and sources count
    as empty strings; columns of ``docs`` named like a result are replaced.
    """
    mine = """n_words word_chars n_symbols n_marks n_capitals n_lines n_dup_lines n_repeat_words n_echoes base_failed
    kept distance limit group count x""".split()
    plain = docs.drop(*[c for c in docs.columns if c.lower() in mine])
    rows = (text_statistics(plain, column).drop(column)
            .withColumn("base_failed", (F.col("n_words") < least_words)
                        | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
            .withColumn("__lang", whole_text("lang")).withColumn("__source", whole_text("source"))
            .withColumn("x", F.array(*traits())))
    rows = materialize(rows, "text-statistics")
    sizes, _ = broadcast_if_small(rows.where("not base_failed").groupBy("__lang", "__source").count())
    grouped = rows.join(sizes, ["__lang", "__source"], "left").withColumn("group", F.when(
        F.col("count") >= least_group, F.concat_ws("\n", "__lang", "__source")).otherwise(F.col("__lang")))
    grouped = grouped.drop("count", "__lang", "__source")
    passed = robust_distances(grouped.where("not base_failed"))
    limit = chi2_quantile(1 - tail, len(LEAST_SPREAD))
    failed = grouped.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return (passed.unionByName(failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(False)))
            .drop("group", "x"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_documents(spark, tables).select("doc_id", "text", "lang", "source")
    return judge_quality(spread_scan(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
