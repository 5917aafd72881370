"""Word counts over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import words
from rivulet.session import scratch_path
from rivulet.sources import files
from rivulet.sources.tables import read_table, spread

WORD_COUNT_SCHEMA = "word STRING, count BIGINT"

# Reference SQL (DuckDB). RE2 has no Unicode-aware \s, so white space is spelled out as
# the Z categories plus \t-\r and U+0085, which together make up Unicode White_Space.
WORD_FREQUENCIES_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(text),
        '[!-/:-@\[-`{-~\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+')) AS word
      FROM documents WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word ORDER BY word
"""


def word_counts(texts: DataFrame, col: str = "text") -> DataFrame:
    """(word, count) over every text, in no particular order.

    Counting is a partial aggregate, so a very common word is summed inside each task
    before the shuffle.
    """
    tokens = texts.select(F.explode(words(F.col(col))).alias("word")).where(F.col("word") != "")
    return tokens.groupBy("word").count()


def word_count(texts: DataFrame, col: str = "text") -> DataFrame:
    """(word, count) over every text, sorted by word."""
    return word_counts(texts, col).orderBy("word")


def word_count_job(spark: SparkSession, tables: str, output: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Count words of ``documents.text``; write one 'word count' line per word, sorted.

    ``partitions`` spreads the input over that many partitions right after the read;
    by default the texts are spread over the cores when the scan gives fewer splits.
    """
    out = output or scratch_path(spark, "word-count")
    texts = spread(read_table(spark, tables, "documents").select("text"), partitions)
    counted = word_count(texts)
    files.write_lines(counted.select(F.concat_ws(" ", "word", F.col("count").cast("string"))), out)
    back = files.read_csv(spark, out, WORD_COUNT_SCHEMA, sep=" ", quote="")
    return back.orderBy("word")


def word_count_text_job(spark: SparkSession, path: str, output: str | None = None,
                        partitions: int | None = None) -> DataFrame:
    """Count words of every line under ``path`` (plain or gzip text files, sub-folders
    included); write one 'word count' line per word, sorted.

    Gzip files cannot be split, so a few large ones arrive as a few partitions;
    ``partitions`` spreads the lines right after the read.
    """
    out = output or scratch_path(spark, "word-count-text")
    lines = files.read_text(spark, path, recursive=True, partitions=partitions)
    counted = word_count(lines, "value")
    files.write_lines(counted.select(F.concat_ws(" ", "word", F.col("count").cast("string"))), out)
    return files.read_csv(spark, out, WORD_COUNT_SCHEMA, sep=" ", quote="").orderBy("word")
