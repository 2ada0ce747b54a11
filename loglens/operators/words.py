"""Corpus operators: lines, word tokens and word statistics.

Files arrive as rows (path, body). Bodies are split into lines and lines into
words inside the task that reads them, and every count is partially
aggregated before it is shuffled, so the shuffle carries distinct words per
task rather than every occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.text import WORD_SEPARATOR, split_lines, word_total, words
from loglens.operators.counting import top_k, top_k_per_group
from loglens.sources.text import lines_of_files
from loglens.storage import materialize


def tokens(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("path",), pattern: str = WORD_SEPARATOR) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(words(F.col(value_col), pattern)).alias("word"))


def corpus_tokens(files: DataFrame, pattern: str = WORD_SEPARATOR, spread: int | None = None) -> DataFrame:
    """(path, word) occurrences of every file, read line by line (see
    ``lines_of_files`` for ``spread``)."""
    return tokens(lines_of_files(files, spread=spread), pattern=pattern)


def word_count(files: DataFrame, pattern: str = WORD_SEPARATOR, spread: int | None = None) -> DataFrame:
    """(word, count) over all files."""
    return corpus_tokens(files, pattern, spread).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_per_file(files: DataFrame, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """(path, word, count) for every word of every file."""
    return corpus_tokens(files, pattern).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))


def word_document_frequency(files: DataFrame, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """(word, files, count): files containing the word and total occurrences.

    Counted per (path, word) first, so the second aggregation sees one row per
    file and word."""
    return (
        word_count_per_file(files, pattern)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("count").cast("long").alias("count"))
    )


def line_counts(files: DataFrame, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """(path, lines, words, chars) per file, empty files included.

    Words never span a line end, so words are counted on the whole body; no
    shuffle is needed because each file is one row."""
    body = F.col("body")
    return files.select(
        "path",
        F.size(split_lines(body)).cast("long").alias("lines"),
        word_total(body, pattern).cast("long").alias("words"),
        F.char_length(body).cast("long").alias("chars"),
    )


def vocabulary_size(files: DataFrame, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """One row: files, total_words, distinct_words."""
    counts = word_count(files, pattern)
    totals = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_words"),
        F.count(F.lit(1)).alias("distinct_words"),
    )
    n_files = files.agg(F.count(F.lit(1)).alias("files"))
    return n_files.crossJoin(totals).select("files", "total_words", "distinct_words")


def keywords(files: DataFrame, k: int, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """The ``k`` words of each file that are frequent in it and rare in others.

    Returns path, rank, word, occurrences, files (that have the word) and score:
    occurrences * ln(all files / files), to 6 decimals; words found in every file score 0
    and are left out. Occurrences are counted per file and word before anything is joined.
    """
    counts = word_count_per_file(files, pattern).withColumnRenamed("count", "occurrences")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = files.agg(F.count(F.lit(1)).alias("all_files"))
    rare = spread.crossJoin(F.broadcast(total)).where("files < all_files").withColumn("weight", F.ln(F.col("all_files") / F.col("files")))
    scored = counts.join(rare, "word").withColumn("score", F.round(F.col("occurrences") * F.col("weight"), 6)).where("score > 0")
    return top_k_per_group(scored, ["path"], "score", ["word"], k).select("path", "rank", "word", "occurrences", "files", "score")


def collocations(files: DataFrame, k: int, pattern: str = WORD_SEPARATOR) -> DataFrame:
    """The ``k`` word pairs that stand side by side far more often than chance explains.

    Returns first_word, second_word, occurrences and score: the log-likelihood ratio of the
    pair's 2x2 table, to 3 decimals. Pairs run on across line ends, not across files. How
    often a word comes first or second is summed from the pair counts, so the text is read once.
    """
    ordered = files.select(words("body", pattern).alias("w"))
    pairs = F.zip_with(F.slice("w", F.lit(1), F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", F.lit(2), F.size("w")), lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    counts = materialize(ordered.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count("*").alias("occurrences")))
    n = F.col("occurrences")
    firsts = counts.groupBy("first_word").agg(F.sum(n).cast("double").alias("a"))
    seconds = counts.groupBy("second_word").agg(F.sum(n).cast("double").alias("b"))
    total = counts.agg(F.sum(n).cast("double").alias("total"))  # one row
    table = counts.join(firsts, "first_word").join(seconds, "second_word").crossJoin(F.broadcast(total))
    a, b, total = F.col("a"), F.col("b"), F.col("total")

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / (row * column / total))).otherwise(0.0)

    score = 2 * (cell(n, a, b) + cell(a - n, a, total - b) + cell(b - n, total - a, b) + cell(total - a - b + n, total - a, total - b))
    likely = table.where(n * total > a * b).select("first_word", "second_word", "occurrences", F.round(score, 3).alias("score"))
    return top_k(likely, "score", ["first_word", "second_word"], k)


def report_lines(ranked: DataFrame, label: str, key_col: str, count_col: str = "count") -> DataFrame:
    """Rank-ordered ``label : KEY count : N`` text lines of a ranking that is
    already cut to its top rows; the numbering window sees only those rows."""
    w = Window.orderBy(F.desc(count_col), F.asc_nulls_last(key_col))
    return ranked.select(
        F.row_number().over(w).alias("rank"),
        F.format_string(f"{label} : %s count : %d", F.coalesce(F.col(key_col), F.lit("null")), F.col(count_col)).alias("line"),
    )
