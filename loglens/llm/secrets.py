"""Secrets in texts, with multipart credentials linked by proximity.

Some parts are reported wherever they stand: assignments to secret names,
access keys and long hexadecimal strings. Others mean little alone: account
names, opaque tokens and service addresses. An interval join within each
document reports these weak parts only where their complements stand close by.
All steps are Spark SQL expressions, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.llm.components import split_by_keys, stored
from loglens.sources.tables import read_table

#: How many characters around a part its complements may stand.
REACH = 200
ASSIGN = "(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
#: Kinds in the order in which spans of one start are listed. The first three are reported always.
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    "account": "(?i:user|username|login|client_?id|account)[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9@._-]{3,}",
    "opaque": "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}",
    "endpoint": "[A-Za-z][A-Za-z0-9+.-]{1,20}://[A-Za-z0-9._~:/?#@!$&()*+,;=%-]+",
}
ALWAYS = ("assign", "access", "hex")
_IDENTIFIERS = ("access", "account")
_SECRETS = ("assign", "hex", "opaque")
MASK = "[secret]"
_BLOCK = 1000


def _parts_of_kind(text: Column, kind: str, pattern: str) -> Column:
    pieces = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda part, before: F.struct(F.lit(kind).alias("kind"), part.alias("part"), F.length(before).alias("before")),
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(pieces, lambda p: p.part.isNotNull())).otherwise(F.array())


def secret_parts(text: Column) -> Column:
    """All matches of all kinds, each with the number of characters since the previous match of its kind."""
    return F.concat(*(_parts_of_kind(text, kind, pattern) for kind, pattern in PATTERNS.items()))


def locate_secrets(parts: DataFrame) -> DataFrame:
    """Spans to report, from ``parts``: a stored table of ``row`` (unique) and ``parts``.

    Returns row, kind, start, end (characters, end exclusive) and part.
    """
    each = parts.select("row", F.posexplode("parts").alias("i", "p")).select("row", "i", "p.*")
    ordered = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("before") + F.length("part")).over(ordered)
    spans = each.withColumn("end", end).withColumn("start", F.col("end") - F.length("part"))
    spans = spans.where((F.col("kind") != "assign") | (F.length(F.regexp_extract("part", ASSIGN, 1)) >= 12))

    always = F.col("kind").isin(*ALWAYS)
    by_start = Window.partitionBy("row").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = F.max(F.when(always, F.col("end"))).over(by_start.orderBy("start"))
    later = F.min(F.when(always, F.col("start"))).over(by_start.orderBy(F.desc("start")))
    clear = always | ((F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end")))
    spans = stored(spans.withColumn("clear", clear).where("clear").select("row", "kind", "start", "end", "part"), "secret-parts")

    def near(weak: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
        """Weak parts that start within reach of a part of these kinds."""
        around = spans.where(F.col("kind").isin(*kinds)).select(F.col("row").alias("r"), (F.col("start") - REACH).alias("from"), (F.col("end") + REACH).alias("to"))
        cells = F.explode(F.sequence(F.floor(F.col("from") / REACH), F.floor(F.col("to") / REACH))).alias("c")
        close = (F.col("row") == F.col("r")) & (F.floor(F.col("start") / REACH) == F.col("c")) & F.col("start").between(F.col("from"), F.col("to"))
        return weak.join(around.select("*", cells), close, "left_semi")

    accounts = near(spans.where("kind = 'account'"), _SECRETS)
    opaque = near(spans.where("kind = 'opaque'"), _IDENTIFIERS)
    endpoints = near(near(spans.where("kind = 'endpoint'"), _IDENTIFIERS), _SECRETS)
    return spans.where(F.col("kind").isin(*ALWAYS)).union(accounts).union(opaque).union(endpoints)


def _without(text: Column, spans: Column) -> Column:
    """``text`` with a mask in place of each of its spans, which are sorted and don't overlap.

    The text is cut into blocks once, so that each piece between spans is read from
    the blocks it lies in and not from the start of the text.
    """

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1), "")
        return F.substring(near, start - first * _BLOCK + 1, end - start)

    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s.end.cast("int")))
    ends = F.concat(F.transform(spans, lambda s: s.start.cast("int")), F.array(F.length(text)))
    gaps = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    kept = F.transform(F.array(blocks), lambda b: F.transform(gaps, lambda g: piece(b, g["start"], g["end"])))
    return F.array_join(F.element_at(kept, 1), MASK)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every reported part of its texts replaced by a mask.

    Columns and rows stay as they are; null and clean texts don't change, and only
    texts with secrets are moved. Parts that overlap share one mask.
    """
    text = F.col(text_col)
    scanned = docs.select(F.md5(text).alias("row"), secret_parts(text).alias("parts")).where(F.size("parts") > 0)
    spans = locate_secrets(stored(scanned.dropDuplicates(["row"]), "scanned"))
    by_start = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum((F.col("start") >= F.coalesce("before", F.lit(0))).cast("int")).over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    islands = spans.withColumn("before", before).withColumn("island", island).groupBy("row", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    found = stored(islands.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "secret-spans")
    touched, rest = split_by_keys(docs, F.xxhash64(F.md5(text)), found.select(F.xxhash64("row")))
    texts = touched.select(F.struct(*touched.columns).alias("doc"), F.md5(text).alias("row")).join(found, "row", "left")
    whole = F.col("doc")[text_col]
    clean = F.when(F.col("spans").isNull(), whole).otherwise(_without(whole, F.col("spans")))
    return rest.union(texts.select(*((clean if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document.

    doc_id, the number of assignments, access keys and hexadecimal strings, the
    checksum of their listing ``kind:start:end,...``, and the listing of all
    spans, linked parts included. A null text has none.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", secret_parts(text).alias("parts")), "scanned")
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    spans = F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end")))
    found = locate_secrets(parts).groupBy("row").agg(spans.alias("spans"), *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ALWAYS))
    base = F.coalesce(_listed(F.filter("spans", lambda s: s.kind.isin(*ALWAYS))), F.lit(""))
    counts = [F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in ALWAYS]
    joined = parts.drop("parts").join(found, "row", "left")
    return joined.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.coalesce(_listed(F.col("spans")), F.lit("")).alias("spans"))
