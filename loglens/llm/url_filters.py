"""Filtering pages by URL: fixed rules first, then a tree of path templates per host.

Path segments that vary within a branch become wildcards, so "/en/471" and
"/en/862" share the template "/en/*". Branches whose labelled pages agree
statistically are merged, from the leaves up. A template is rejected if its labelled pages
are mostly bad, smoothed by what is known of its host and of all hosts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import stored
from loglens.sources.tables import read_table

#: (verdict, host and path prefix).
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: A branch with more different segments than this is variable.
MAX_BRANCHES = 20
#: Labelled pages that the evidence of the level above weighs as much as.
PRIOR = 4.0
_SALTS = 32


def url_host(url: Column) -> Column:
    """What follows the first "://", up to "/", "?", "#" or the end; A-Z lower-cased. Empty without "://"."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits the host, or a domain above it, and the start of the path; null if none does.

    The result is a struct of ``rule`` and ``verdict``.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + prefix))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _joined(big: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which a key that holds much of ``big`` is dealt over several tasks."""
    salt = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")
    dealt = big.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(_SALTS)).cast("int"))
    return dealt.join(small.select("*", salt), [*keys, "salt"], "left").drop("salt")


def path_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to ``pages`` (id, host, path).

    Digits within a segment count as one wildcard from the start. Level by
    level, a branch with over ``MAX_BRANCHES`` different segments gets one
    wildcard for all of them, at any depth. Empty segments are skipped.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    pages = pages.withColumns({"segments": F.transform(segments, lambda s: F.regexp_replace(s, "[0-9]+", "*")), "template": F.lit("")})
    segment = F.get("segments", F.lit(0))
    done = []
    while not done or not pages.isEmpty():
        below = pages.select("host", "template", "segments").distinct().groupBy("host", "template")
        branches = below.agg(F.count(F.lit(1)).alias("paths"), (F.count_distinct(segment) > MAX_BRANCHES).alias("variable"))
        # With no more different paths than that below a branch, nothing down there can be variable: its pages are finished at once.
        pages = _joined(pages, branches.where(F.col("paths") > MAX_BRANCHES).drop("paths"), ["host", "template"])
        goes_on = F.col("variable").isNotNull() & (F.size("segments") > 0)
        step = F.concat(F.lit("/"), F.when(F.col("variable"), F.lit("*")).otherwise(segment))
        rest = F.array_join(F.transform("segments", lambda s: F.concat(F.lit("/"), s)), "")
        template = F.concat("template", F.when(goes_on, step).otherwise(rest))
        left = F.when(goes_on, F.slice("segments", 2, F.size("segments"))).otherwise(F.slice("segments", 1, 0))
        level = stored(pages.withColumns({"template": template, "segments": left}).drop("variable"), "templates")
        done.append(level.where(F.size("segments") == 0).drop("segments"))
        pages = level.where(F.size("segments") > 0)
    return reduce(DataFrame.unionByName, done)


def _merged_branches(counts: DataFrame) -> DataFrame:
    """Replace ``n`` and ``k`` of every (host, template) by those of the branch it merges into.

    From the template upwards, a branch joins the next larger one around it while
    their shares of bad pages don't differ by more than chance allows (a Hoeffding
    bound on each). Branches are told apart by hashes, so deep paths stay small.
    """
    segments = F.split("template", "/")
    around = F.transform(F.sequence(F.lit(1), F.size(segments)), lambda i: F.xxhash64(F.slice(segments, F.lit(1), i)))
    rows = counts.select("host", "template", "n", "k", F.posexplode(around).alias("depth", "branch"))
    whole = rows.groupBy("host", "branch").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    steps = F.array_sort(F.collect_list(F.struct((-F.col("depth")).alias("order"), F.col("all_n").alias("n"), F.col("all_k").alias("k"))))
    chains = rows.join(whole, ["host", "branch"]).groupBy("host", "template", "n", "k").agg(steps.alias("steps"))

    def climb(own: Column, larger: Column) -> Column:
        n, all_n = F.greatest(own["n"], F.lit(1)), F.greatest(larger["n"], F.lit(1))
        bound = F.sqrt(F.log(F.lit(2 / 0.05)) / 2) * (1 / F.sqrt(n) + 1 / F.sqrt(all_n))
        joins = own["rising"] & (own["n"] > 0) & (F.abs(own["k"] / n - larger["k"] / all_n) < bound)
        return F.when(joins, F.struct(F.lit(True).alias("rising"), larger["n"].alias("n"), larger["k"].alias("k"))).otherwise(
            F.struct(F.lit(False).alias("rising"), own["n"].alias("n"), own["k"].alias("k"))
        )

    top = F.aggregate("steps", F.struct(F.lit(True).alias("rising"), F.col("n").alias("n"), F.col("k").alias("k")), climb)
    return chains.select("host", "template", top.alias("top")).select("host", "template", "top.n", "top.k")


def template_purity(templated: DataFrame) -> DataFrame:
    """Smoothed share of bad pages of every (host, template).

    ``templated`` has host, template and ``bad`` (null if a page isn't labelled).
    Each template counts with the branch it merges into. Each level is smoothed by
    the one above: merged branch, host, the same template over all hosts, everything.
    """
    counts = templated.groupBy("host", "template").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("k"))
    counts = stored(counts, "template-counts")
    total = counts.agg(F.sum("k"), F.sum("n")).first()
    overall = ((total[0] or 0) + 0.5) / ((total[1] or 0) + 1.0)

    def smoothed(bad: Column, labelled: Column, above: Column) -> Column:
        return (bad + PRIOR * above) / (labelled + PRIOR)

    everywhere = counts.groupBy("template").agg(smoothed(F.sum("k"), F.sum("n"), F.lit(overall)).alias("everywhere"))
    hosts = counts.groupBy("host").agg(F.sum("k").alias("host_k"), F.sum("n").alias("host_n"))
    joined = _merged_branches(counts).join(everywhere, "template").join(hosts, "host")
    above = smoothed(F.col("host_k"), F.col("host_n"), F.col("everywhere"))
    return joined.select("host", "template", smoothed(F.col("k"), F.col("n"), above).alias("bad_share"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Verdict on every page: id, host, path, rule, template, bad_share and verdict (allow or block).

    Pages that a rule decides are the labelled examples from which templates are
    judged; pages without a rule are blocked if over half of their template is
    estimated bad. A null or malformed URL has an empty host and path.
    """
    url = F.col(url_col).cast("string")
    split = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.select("id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("by_rule"))
    templated = path_templates(ruled)
    shares = template_purity(templated.select("host", "template", (F.col("by_rule") == "block").alias("bad")))
    judged = _joined(templated, shares, ["host", "template"])
    learned = F.when(F.col("bad_share") > 0.5, "block").otherwise("allow")
    return judged.select("id", "host", "path", "rule", "template", "bad_share", F.coalesce("by_rule", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL: page_id, host, path, rule, verdict, template, bad_share."""
    judged = judge_urls(read_table(spark, data_dir, "pages"))
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "template", "bad_share")
