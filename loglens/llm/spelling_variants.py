"""Spelling variants of words, found by asymmetric chunks.

Words are near each other if one inserted, deleted or replaced letter turns one into the
other. One word of a pair contributes two disjoint chunks, its halves; the other the grams
of the same length at every place to which one edit can shift such a chunk. An edit lies
in one half and leaves the other whole, so near words always share a chunk; candidates
are then verified. Where very many words share a chunk, the half that may differ is cut
into single letters and everything around one letter has to agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import keeps_only_result, stored

#: Words sharing one chunk beyond which the chunk is refined.
CROWD = 200
#: Parts of a refined word at most. Up to this length each part is one letter.
_PARTS = 128
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text_col: str = "text", letters: int = 7, least: int = 2) -> DataFrame:
    """(word, n) of every word with at least ``letters`` letters and ``least`` occurrences.

    Words are maximal runs of Latin letters (U+00C0 to U+00FF included); A-Z are lower-cased.
    """
    runs = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{letters},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("run")).groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _around(word: Column, length: Column, part: Column, parts: Column) -> Column:
    """Hash of a word of ``length`` letters without one of its parts. A word one letter shorter stands for what
    a word of that length would be after a deletion in this part."""
    start, end = F.floor(length * part / parts).cast("int"), F.floor(length * (part + 1) / parts).cast("int")
    return F.xxhash64(length, part, parts, F.left(word, start), F.right(word, length - end))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) of all pairs that one edit apart, in both directions; ``words`` has distinct word and n."""
    sized = words.withColumn("size", F.length("word"))
    roles = sized.select("*", F.explode(F.array(F.col("size"), F.col("size") + 1)).alias("length"))  # own length: chunks; one more: grams only
    chunks = roles.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("half"))
    chunks = stored(chunks.withColumn("key", _around(F.col("word"), F.col("length"), F.col("half"), F.lit(2))), "chunks")
    crowded = chunks.groupBy("key").agg(F.count("*").alias("sharing")).where(F.col("sharing") > CROWD).select("key")
    parts = F.least(F.col("length") + F.col("length") % 2, F.lit(_PARTS))
    first, last = (F.col("half") * F.col("parts") / 2).cast("int"), ((F.col("half") + 1) * F.col("parts") / 2 - 1).cast("int")
    refined = chunks.join(crowded, "key", "left_semi").withColumn("parts", parts).select("*", F.explode(F.sequence(first, last)).alias("part"))
    refined = refined.withColumn("key", _around(F.col("word"), F.col("length"), F.col("part"), F.col("parts")))
    columns = ["key", "word", "n", "size", "length"]
    keyed = chunks.join(crowded, "key", "left_anti").select(columns).union(refined.select(columns))
    own = keyed.where("size = length").select("key", "word", "n", "size")
    others = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("size").alias("near_size"))
    once = (F.col("near_size") < F.col("size")) | (F.col("near") < F.col("word"))
    pairs = own.join(others, "key").where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms lead in the end. Forms are ever more frequent, so the steps, which double, are few."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.toDF("root", "next")
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if not moved:
            return roots


@keeps_only_result
def spelling_variants(docs: DataFrame, text_col: str = "text", letters: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The likely right form of every word in ``docs``.

    Returns word, form (the most frequent near word, the first of equals, if it is at
    least ``ratio`` times as frequent; else null), root (the form of the form and so on;
    the word itself if it has none), n, n_near and form_n. Null and empty texts have no
    words; repeated rows count again; other columns play no part.
    """
    words = stored(word_counts(docs, text_col, letters, least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    likely = -F.col("best.order") >= F.col("n") * ratio
    formed = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.order")).alias("form_n"))
    formed = stored(formed, "forms")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
