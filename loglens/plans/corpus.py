"""Corpus jobs over ``text_files`` (path, body)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import sketches, words
from loglens.operators.counting import count_by, top_k, top_k_per_group
from loglens.operators.word_index import build_index
from loglens.sources.tables import read_table
from loglens.sources.text import lines_of_files
from loglens.storage import new_output_dir

TOP_WORDS = 50


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files").select("path", "body")


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every corpus file: (path, value)."""
    return lines_of_files(_files(spark, data_dir)).select("path", "value")


def copy_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line of every corpus file to a text folder; return what was written."""
    out = new_output_dir(spark, "copy_text_lines")
    lines_of_files(_files(spark, data_dir)).select("value").write.text(out)
    # Values hold no line ends, so each written line reads back as one row.
    return spark.read.option("lineSep", "\n").text(out)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, word) for every word occurrence."""
    return words.corpus_tokens(_files(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count) over the whole corpus."""
    return words.word_count(_files(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return top_k(word_count(spark, data_dir), "count", ["word"], k)


def word_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word : W count : N`` lines of the top-50 ranking."""
    return words.report_lines(top_words(spark, data_dir), "word", "word")


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_count_per_file(_files(spark, data_dir))


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_document_frequency(_files(spark, data_dir))


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.line_counts(_files(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.vocabulary_size(_files(spark, data_dir))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 most frequent words of each file with their rank."""
    counts = words.word_count_per_file(_files(spark, data_dir))
    return top_k_per_group(counts, ["path"], "count", ["word"], 5).select(
        "path", "word", "count", F.col("rank").cast("int").alias("rank")
    )


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 words that best characterise each file."""
    return words.keywords(_files(spark, data_dir), 10)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 word pairs that stand side by side far more often than chance explains."""
    return words.collocations(_files(spark, data_dir), 50)


def word_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a positional index of the corpus; ``find_phrase`` looks words and phrases up in it."""
    return build_index(_files(spark, data_dir), out_dir or new_output_dir(spark, "word_index"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact word total and estimated vocabulary size (standard error 0.4%, from 64 KB a task)."""
    toks = words.corpus_tokens(_files(spark, data_dir))
    return toks.agg(
        F.count(F.lit(1)).alias("total_words"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", 16)).alias("approx_distinct_words"),
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 most frequent words with estimated counts.

    In a corpus whose words are about equally frequent the sketch can't tell 50
    apart; exact counts are ranked then."""
    toks = words.corpus_tokens(_files(spark, data_dir)).select("word")
    found = sketches.frequent_items(toks, "word", TOP_WORDS, tracked=100_000).first()["items"][:TOP_WORDS]
    if len(found) < TOP_WORDS:
        return top_k(count_by(toks, ["word"], "approx_count"), "approx_count", ["word"], TOP_WORDS)
    return spark.createDataFrame([(i["item"], i["count"]) for i in found], "word string, approx_count long")


# DuckDB statements of what the corpus jobs return, over the table text_files.
# Words never span a line end, so they can be taken from the whole body.
WORD_COUNT_SQL = r"""
SELECT lower(w) AS word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(body, '[^A-Za-z0-9_]+')) AS w FROM text_files)
WHERE w <> ''
GROUP BY 1
"""

TOP_WORDS_SQL = f"SELECT * FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word ASC NULLS LAST LIMIT 50"

WORD_COUNT_PER_FILE_SQL = r"""
SELECT path, lower(w) AS word, count(*)::BIGINT AS count
FROM (SELECT path, unnest(regexp_split_to_array(body, '[^A-Za-z0-9_]+')) AS w FROM text_files)
WHERE w <> ''
GROUP BY 1, 2
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(*)::BIGINT AS files, sum(count)::BIGINT AS count
FROM ({WORD_COUNT_PER_FILE_SQL}) GROUP BY word
"""

VOCABULARY_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM text_files)::BIGINT AS files,
       coalesce(sum(count), 0)::BIGINT AS total_words,
       count(*)::BIGINT AS distinct_words
FROM ({WORD_COUNT_SQL})
"""

LINE_COUNTS_SQL = r"""
SELECT path,
       CASE WHEN body = '' THEN 0
            ELSE len(regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) END::BIGINT AS lines,
       len(list_filter(regexp_split_to_array(body, '[^A-Za-z0-9_]+'), lambda w: w <> ''))::BIGINT AS words,
       length(body)::BIGINT AS chars
FROM text_files
"""
