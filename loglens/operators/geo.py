"""IP-to-country database and country lookup.

The database is a table of CIDR networks (``geo_blocks``: network, geo_id)
plus country names (``geo_countries``). Networks become address ranges as
16-byte big-endian binaries (IPv4 mapped into ::ffff:0:0/96), so one ordering
serves both families.

Lookup is a range join. A bare ``BETWEEN`` plans as a nested-loop join, so the
ranges are keyed by *buckets*: fixed address prefixes ("levels"). A network of
prefix length p is filed under the longest level <= p (networks shorter than
the shortest level are spread over that level's buckets, a bounded fan-out),
and an address probes each level with its own prefix. Every probe is then an
equi-join on (bucket) plus a ``BETWEEN`` check against the few networks in that
bucket. Networks are disjoint, so at most one level matches.

With a size-checked broadcast of the bucketed ranges each probe is a
map-side hash lookup: enriching the log needs no shuffle at all. Above the
bound, addresses are first reduced to distinct texts and joined with shuffles.

Two further strategies, a scalar lookup function (``enrich(...,
strategy="udf")``) and a lookup prepared once per partition
(``counts_per_partition``), binary-search a broadcast copy of the sorted
ranges with NumPy on Arrow batches and give the same answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.ip import (
    bits_of_hex,
    family_of_hex,
    hex_of_bits,
    key_of_hex,
    next_bits,
    with_ip_hex,
    with_ip_fields,
)
from loglens.storage import materialize

UNKNOWN = "Unknown"

# Bucket levels in bits of the 128-bit (mapped) address space.
# IPv4: /8, /16 and /24 of the IPv4 address (96 + 8, 96 + 16, 96 + 24).
V4_LEVELS = (104, 112, 120)
# IPv6: every 8 bits from /16 to /64.
V6_LEVELS = (16, 24, 32, 40, 48, 56, 64)

# Bucketed range rows allowed in a broadcast (about 100 bytes each).
MAX_BROADCAST_RANGES = 2_000_000

_CIDR_RE = r"^[^/]+/[0-9]{1,3}\z"


# ------------------------------------------------------------------ networks

def parse_networks(blocks: DataFrame, network_col: str = "network") -> DataFrame:
    """Parse CIDR text: adds family, prefix_len, p128 (prefix length in the
    128-bit space), start_bits (the network's start as 128 bits), valid_cidr,
    host_bits_zero, range_start and range_end (16-byte binaries)."""
    net = F.col(network_col)
    blocks = with_ip_hex(blocks.withColumn("__addr", F.substring_index(net, "/", 1)), "__addr", "__h")
    addr_text = F.col("__addr")
    plen = F.substring_index(net, "/", -1).try_cast("int")
    text_family = F.when(addr_text.contains(":"), F.lit(6)).otherwise(F.lit(4))
    h = F.col("__h")
    max_len = F.when(text_family == 4, F.lit(32)).otherwise(F.lit(128))
    valid = (
        net.rlike(_CIDR_RE)
        & h.isNotNull()
        & (plen <= max_len)
        # A dotted quad is an IPv4 network; an IPv6 text stays IPv6 even when
        # it falls into the mapped block.
        & ((text_family == 6) | (family_of_hex(h) == 4))
    )
    p128 = plen + F.when(text_family == 4, F.lit(96)).otherwise(F.lit(0))
    staged = blocks.withColumns(
        {
            "valid_cidr": F.coalesce(valid, F.lit(False)),
            "family": text_family,
            "prefix_len": plen,
            "p128": p128,
            "__bits": bits_of_hex(h),
        }
    )
    bits = F.col("__bits")
    pfx = F.substring(bits, F.lit(1), F.col("p128"))
    start_bits = F.concat(pfx, F.repeat(F.lit("0"), F.lit(128) - F.col("p128")))
    end_bits = F.concat(pfx, F.repeat(F.lit("1"), F.lit(128) - F.col("p128")))
    return (
        staged.withColumns(
            {
                "start_bits": F.when(F.col("valid_cidr"), start_bits),
                "host_bits_zero": F.when(F.col("valid_cidr"), bits == start_bits),
                "__end_bits": F.when(F.col("valid_cidr"), end_bits),
            }
        )
        .withColumns(
            {
                "range_start": key_of_hex(hex_of_bits(F.col("start_bits"))),
                "range_end": key_of_hex(hex_of_bits(F.col("__end_bits"))),
            }
        )
        .drop("__bits", "__end_bits", "__addr", "__h")
    )


def overlapping_pairs(parsed: DataFrame) -> DataFrame:
    """Pairs (network, other) of valid networks of one family sharing an address.

    Aligned CIDR blocks overlap only by nesting, so B overlaps A exactly when
    A's prefix of length p_A equals B's start bits cut to p_A with p_A <= p_B.
    Each network probes its ancestors at the prefix lengths that occur in the
    table (a small set), turning the check into an equi-join. A network listed
    twice overlaps itself.
    """
    nets = parsed.filter(F.col("valid_cidr")).select("network", "family", "p128", "start_bits")
    lengths = nets.select("family", F.col("p128").alias("q")).distinct()
    probes = (
        nets.alias("b")
        .join(F.broadcast(lengths.alias("l")), (F.col("b.family") == F.col("l.family")) & (F.col("l.q") <= F.col("b.p128")))
        .select(
            F.col("b.network").alias("inner"),
            F.col("b.family").alias("family"),
            F.col("l.q").alias("q"),
            F.substring(F.col("b.start_bits"), F.lit(1), F.col("l.q")).alias("prefix"),
        )
    )
    outer = nets.select(
        F.col("network").alias("outer"),
        "family",
        F.col("p128").alias("q"),
        F.substring(F.col("start_bits"), F.lit(1), F.col("p128")).alias("prefix"),
    )
    pairs = probes.join(outer, ["family", "q", "prefix"]).filter(F.col("inner") != F.col("outer"))
    repeated = nets.groupBy("network").count().filter("count > 1").select("network", F.col("network").alias("other"))
    return pairs.select(
        F.least("inner", "outer").alias("network"), F.greatest("inner", "outer").alias("other")
    ).distinct().unionByName(repeated)


def parsed_networks(blocks: DataFrame) -> DataFrame:
    """``parse_networks`` stored once, so the joins below start from a scan."""
    return materialize(parse_networks(blocks))


def validate_ip_ranges(blocks: DataFrame, countries: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Every fault of the database as (network, problem, other).

    Problems: ``bad_cidr``, ``host_bits``, ``overlap`` (one row per pair,
    network before other in code-point order) and ``unknown_geo_id``.
    """
    if parsed is None:
        parsed = parsed_networks(blocks)
    bad = parsed.filter(~F.col("valid_cidr")).select(
        "network", F.lit("bad_cidr").alias("problem"), F.lit(None).cast("string").alias("other")
    )
    host = parsed.filter(F.col("valid_cidr") & ~F.col("host_bits_zero")).select(
        "network", F.lit("host_bits").alias("problem"), F.lit(None).cast("string").alias("other")
    )
    overlap = overlapping_pairs(parsed).select("network", F.lit("overlap").alias("problem"), "other")
    unknown = (
        blocks.filter(F.col("geo_id").isNotNull())
        .join(countries.select("geo_id"), "geo_id", "left_anti")
        .select("network", F.lit("unknown_geo_id").alias("problem"), F.lit(None).cast("string").alias("other"))
    )
    return bad.unionByName(host).unionByName(overlap).unionByName(unknown)


class InvalidRangeTable(ValueError):
    """The IP-to-country database has malformed, unaligned or overlapping networks."""


def ip_range_table(blocks: DataFrame, countries: DataFrame, check: bool = True) -> DataFrame:
    """Validated ranges: network, family, range_start, range_end, country, geo_id.

    ``country`` is the country name, null when the network has no geo_id or the
    country has no name. With ``check`` the database is validated first and a
    bad one raises ``InvalidRangeTable`` instead of returning rows.
    """
    parsed = parsed_networks(blocks)
    if check:
        faults = validate_ip_ranges(blocks, countries, parsed).filter(F.col("problem") != "unknown_geo_id")
        sample = faults.limit(5).collect()
        if sample:
            detail = ", ".join(f"{r.network} ({r.problem}{' with ' + r.other if r.other else ''})" for r in sample)
            raise InvalidRangeTable(f"IP range table rejected: {detail}")
    # Countries are keyed by unique two-letter ISO codes, so there are at most
    # 26 * 26 rows to broadcast.
    names = countries.select("geo_id", F.col("country_name").alias("country"))
    return parsed.join(F.broadcast(names), "geo_id", "left").select(
        "network", "family", "range_start", "range_end", "country", "geo_id", "p128", "start_bits"
    )


def coalesce_ranges(ranges: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Merge adjacent networks of the same non-null geo_id into maximal ranges:
    (family, range_start, range_end, geo_id, networks).

    Islands are first formed within address buckets (the first ``bucket_bits``
    bits of the family's own space, so no window holds a whole family); only
    islands touching a bucket edge can merge further, and those few are joined
    in a second pass.
    """
    offset = F.when(F.col("family") == 4, F.lit(96)).otherwise(F.lit(0))
    r = ranges.select(
        F.col("family").cast("int").alias("family"),
        "geo_id",
        "start_bits",
        F.concat(
            F.substring("start_bits", F.lit(1), F.col("p128")), F.repeat(F.lit("1"), F.lit(128) - F.col("p128"))
        ).alias("end_bits"),
        F.substring("start_bits", F.lit(1), offset + bucket_bits).alias("bucket"),
    )

    def islands(df: DataFrame, part: list[str]) -> DataFrame:
        w = Window.partitionBy(*part).orderBy("start_bits")
        prev_next = F.lag(next_bits(F.col("end_bits"))).over(w)
        prev_geo = F.lag("geo_id").over(w)
        starts = ~(
            (prev_next == F.col("start_bits")) & (prev_geo == F.col("geo_id")) & F.col("geo_id").isNotNull()
        )
        marked = df.withColumn("__new", F.coalesce(starts, F.lit(True)).cast("int"))
        grouped = marked.withColumn(
            "__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
        return grouped.groupBy(*part, "__island").agg(
            F.first("family").alias("family_"),
            F.first("geo_id").alias("geo_id_"),
            F.min("start_bits").alias("start_bits_"),
            F.max("end_bits").alias("end_bits_"),
            F.sum("networks").cast("long").alias("networks_"),
        )

    stage1 = islands(r.withColumn("networks", F.lit(1)), ["family", "bucket"]).select(
        F.col("family_").alias("family"), "bucket",
        F.col("geo_id_").alias("geo_id"), F.col("start_bits_").alias("start_bits"),
        F.col("end_bits_").alias("end_bits"), F.col("networks_").alias("networks"),
    )
    # Only the first and last island of each bucket can continue across its edges.
    wb = Window.partitionBy("family", "bucket")
    edge = stage1.withColumns(
        {"__first": F.col("start_bits") == F.min("start_bits").over(wb), "__last": F.col("start_bits") == F.max("start_bits").over(wb)}
    )
    inner = edge.filter(~F.col("__first") & ~F.col("__last")).select("family", "geo_id", "start_bits", "end_bits", "networks")
    edges = edge.filter(F.col("__first") | F.col("__last")).select("family", "geo_id", "start_bits", "end_bits", "networks")
    stage2 = islands(edges, ["family"]).select(
        F.col("family_").alias("family"), F.col("geo_id_").alias("geo_id"),
        F.col("start_bits_").alias("start_bits"), F.col("end_bits_").alias("end_bits"), F.col("networks_").alias("networks"),
    )
    merged = inner.unionByName(stage2)
    return merged.select(
        "family",
        F.unhex(hex_of_bits(F.col("start_bits"))).alias("range_start"),
        F.unhex(hex_of_bits(F.col("end_bits"))).alias("range_end"),
        "geo_id",
        "networks",
    )


def networks_from_ranges(
    ranges: DataFrame,
    start_col: str = "range_start",
    end_col: str = "range_end",
    country_col: str = "country",
) -> tuple[DataFrame, DataFrame]:
    """Turn a database of inclusive address ranges into (blocks, countries)
    tables for ``CountryLookup``.

    Bounds are address literals (string), IPv4 numbers (bigint) or 16-byte IPv6
    binaries. Literals must be valid and of one family. Each range is
    cut into the fewest CIDR blocks covering it exactly (at most 2 * 128), by
    Python's ipaddress on the rows of this small table. A range whose start
    lies after its end raises ``InvalidRangeTable``; overlapping ranges give
    overlapping blocks, which the lookup rejects.
    """
    if ranges.schema[start_col].dataType.simpleString() == "string":
        ranges = with_ip_fields(with_ip_fields(ranges, start_col, "lo_"), end_col, "hi_")
        sound = (F.col("lo_family") == F.col("hi_family")) & (F.col("lo_ip_key") <= F.col("hi_ip_key"))
        faulty = ranges.filter(~F.coalesce(sound, F.lit(False))).select(start_col, end_col).limit(5).collect()
        if faulty:
            raise InvalidRangeTable("IP range table rejected: " + ", ".join(f"{r[0]} to {r[1]}" for r in faulty))
        start_col, end_col = "lo_addr", "hi_addr"
    elif inverted := ranges.filter(F.col(start_col) > F.col(end_col)).limit(5).collect():
        raise InvalidRangeTable(f"IP range table rejected: {len(inverted)} or more ranges start after their end")

    def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import ipaddress

        def addr(v):
            if isinstance(v, (bytes, bytearray)):
                return ipaddress.IPv6Address(bytes(v))
            if isinstance(v, str):
                return ipaddress.ip_address(v)
            return ipaddress.IPv4Address(int(v))

        for pdf in batches:
            nets, names = [], []
            for lo, hi, name in zip(pdf["lo"], pdf["hi"], pdf["name"]):
                for net in ipaddress.summarize_address_range(addr(lo), addr(hi)):
                    nets.append(str(net))
                    names.append(None if name is None or (isinstance(name, float) and name != name) else name)
            yield pd.DataFrame({"network": pd.Series(nets, dtype=object), "name": pd.Series(names, dtype=object)})

    start_type = ranges.schema[start_col].dataType.simpleString()
    if start_type not in ("string", "bigint", "int", "binary"):
        raise InvalidRangeTable(f"range bounds must be string, bigint or binary, not {start_type}")
    cols = ranges.select(
        F.col(start_col).alias("lo"), F.col(end_col).alias("hi"), F.col(country_col).cast("string").alias("name")
    )
    named = cols.mapInPandas(to_blocks, "network string, name string")
    # Country names get small surrogate ids; a null name stays a null id.
    countries = (
        named.select("name").filter(F.col("name").isNotNull()).distinct()
        .withColumn("geo_id", F.xxhash64("name"))
        .select("geo_id", F.lit(None).cast("string").alias("iso_code"), F.col("name").alias("country_name"), F.lit(None).cast("string").alias("continent"))
    )
    blocks = named.select("network", F.when(F.col("name").isNotNull(), F.xxhash64("name")).alias("geo_id"))
    return blocks, countries


# ------------------------------------------------------------------ buckets

def _level_expr(family: Column, p128: Column) -> Column:
    def pick(levels: tuple[int, ...]) -> Column:
        expr = F.lit(levels[0])
        for lv in levels[1:]:
            expr = F.when(p128 >= lv, F.lit(lv)).otherwise(expr)
        return expr

    return F.when(family == 4, pick(V4_LEVELS)).otherwise(pick(V6_LEVELS))


def _bits_to_binary(bits: Column, nbits: Column) -> Column:
    return F.unhex(
        F.concat_ws(
            "",
            F.transform(
                F.sequence(F.lit(0), F.greatest(nbits / 4 - 1, F.lit(0)).cast("int")),
                lambda i: F.conv(F.substring(bits, i * 4 + 1, 4), 2, 16),
            ),
        )
    )


def bucket_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges filed under lookup buckets: family, level, bucket, range_start,
    range_end, country. A network shorter than its level is spread over
    2^(level - p) buckets (at most 2^8 for IPv4)."""
    lvl = _level_expr(F.col("family"), F.col("p128"))
    staged = ranges.withColumn("level", lvl)
    span = F.greatest(F.col("level") - F.col("p128"), F.lit(0))
    staged = staged.withColumn(
        "__suffix",
        F.explode(F.sequence(F.lit(0), (F.pow(F.lit(2), span) - 1).cast("int"))),
    )
    key_bits = F.when(
        F.col("p128") >= F.col("level"), F.substring(F.col("start_bits"), F.lit(1), F.col("level"))
    ).otherwise(
        F.concat(
            F.substring(F.col("start_bits"), F.lit(1), F.col("p128")),
            F.lpad(F.bin(F.col("__suffix")), span, "0"),
        )
    )
    return staged.select(
        "family",
        "level",
        _bits_to_binary(key_bits, F.col("level")).alias("bucket"),
        "range_start",
        "range_end",
        "country",
    )


def _probe_bucket(family: Column, key: Column, fam: int, level: int) -> Column:
    return F.when(family == fam, F.substring(key, 1, level // 8))


def lookup_by_buckets(
    df: DataFrame,
    buckets: DataFrame,
    levels: list[tuple[int, int]],
    family_col: str,
    key_col: str,
    out_col: str,
    broadcast: bool,
) -> DataFrame:
    """Add ``out_col``: the country of the network containing ``key_col``,
    null when the network has no name, ``Unknown`` when none contains it.

    One left equi-join per (family, level) that occurs in the database.
    """
    fam, key = F.col(family_col), F.col(key_col)
    out = df
    matched = []
    for i, (f, lv) in enumerate(levels):
        side = buckets.filter((F.col("family") == f) & (F.col("level") == lv)).select(
            F.col("bucket").alias(f"__b{i}"),
            F.col("range_start").alias(f"__s{i}"),
            F.col("range_end").alias(f"__e{i}"),
            F.col("country").alias(f"__c{i}"),
        )
        if broadcast:
            side = F.broadcast(side)
        cond = (
            (_probe_bucket(fam, key, f, lv) == F.col(f"__b{i}"))
            & (key >= F.col(f"__s{i}"))
            & (key <= F.col(f"__e{i}"))
        )
        out = out.join(side, cond, "left")
        matched.append(i)
    country = F.lit(UNKNOWN)
    for i in reversed(matched):
        country = F.when(F.col(f"__s{i}").isNotNull(), F.col(f"__c{i}")).otherwise(country)
    drop = [c for i in matched for c in (f"__b{i}", f"__s{i}", f"__e{i}", f"__c{i}")]
    return out.withColumn(out_col, country).drop(*drop)


class CountryLookup:
    """A prepared IP-to-country lookup over a validated range table.

    Preparation runs small actions on the database only (its validation, its
    bucketed size and the levels present); the log is never touched.
    """

    def __init__(
        self,
        blocks: DataFrame,
        countries: DataFrame,
        check: bool = True,
        max_broadcast_ranges: int = MAX_BROADCAST_RANGES,
    ):
        self.ranges = ip_range_table(blocks, countries, check=check)
        self.buckets = materialize(bucket_ranges(self.ranges))
        stats = self.buckets.groupBy("family", "level").count().collect()
        self.levels = sorted((r["family"], r["level"]) for r in stats)
        self.n_buckets = sum(r["count"] for r in stats)
        self.broadcast = self.n_buckets <= max_broadcast_ranges
        self._arrays = None

    # -- join strategy -----------------------------------------------------
    def country_of_keys(self, df: DataFrame, family_col: str, key_col: str, out_col: str = "country") -> DataFrame:
        """Lookup for parsed addresses (family, 16-byte key) already on ``df``."""
        return lookup_by_buckets(df, self.buckets, self.levels, family_col, key_col, out_col, self.broadcast)

    def enrich(self, df: DataFrame, ip_col: str = "ip", out_col: str = "country", strategy: str = "join") -> DataFrame:
        """Add the country of the address text ``ip_col`` to every row."""
        staged = with_ip_hex(df, ip_col, "__h").withColumns(
            {"__fam": family_of_hex(F.col("__h")), "__key": key_of_hex(F.col("__h"))}
        )
        if strategy == "join" or (strategy == "udf" and not self.broadcast):
            if self.broadcast or df.isStreaming:
                out = self.country_of_keys(staged, "__fam", "__key", out_col)
            else:
                # Too large to broadcast: resolve each distinct text once, then
                # join back (null-safe, so a null ip finds its "Unknown").
                texts = staged.select(F.col(ip_col).alias("__ip"), "__fam", "__key").distinct()
                resolved = self.country_of_keys(texts, "__fam", "__key", out_col).select("__ip", out_col)
                out = staged.join(resolved, staged[ip_col].eqNullSafe(resolved["__ip"]), "left").drop("__ip")
        elif strategy == "udf":
            out = staged.withColumn(out_col, self.country_udf()(F.col("__fam"), F.col("__key")))
        else:
            raise ValueError(f"unknown strategy {strategy!r}")
        return out.drop("__h", "__fam", "__key")

    # -- NumPy strategies ----------------------------------------------------
    def sorted_arrays(self):
        """Sorted range arrays per family, shipped to executors as a broadcast.

        Only for tables that passed the broadcast size bound."""
        if not self.broadcast:
            raise ValueError(
                f"{self.n_buckets} bucketed ranges exceed the broadcast bound; use strategy='join'"
            )
        if self._arrays is None:
            pdf = self.ranges.select("family", "range_start", "range_end", "country").toPandas()
            tables = {}
            for fam, part in pdf.groupby("family"):
                part = part.sort_values("range_start", key=lambda s: s.map(bytes))
                tables[int(fam)] = (
                    np.array([bytes(b) for b in part["range_start"]], dtype="S16"),
                    np.array([bytes(b) for b in part["range_end"]], dtype="S16"),
                    part["country"].astype(object).to_numpy(),
                )
            sc = self.ranges.sparkSession.sparkContext
            self._arrays = sc.broadcast(tables)
        return self._arrays

    def country_udf(self):
        """Vectorised scalar lookup (family, key) -> country as a pandas UDF."""
        arrays = self.sorted_arrays()
        search = range_searcher()

        @F.pandas_udf(T.StringType())
        def country_of(family: pd.Series, key: pd.Series) -> pd.Series:
            return pd.Series(search(arrays.value, family, key), index=family.index)

        return country_of

    def counts_per_partition(self, df: DataFrame, ip_col: str = "ip", count_col: str = "count") -> DataFrame:
        """(country, count) summed per partition with a lookup prepared once per
        partition, then added across partitions. A database too large for every
        task is joined instead, once per distinct address text."""
        if not self.broadcast:
            return self.enrich(df.select(ip_col), ip_col).groupBy("country").agg(F.count("*").alias(count_col))
        arrays = self.sorted_arrays()
        search = range_searcher()
        staged = with_ip_hex(df.select(ip_col), ip_col, "__h").select(
            family_of_hex(F.col("__h")).alias("family"), key_of_hex(F.col("__h")).alias("key")
        )

        def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tables = arrays.value
            totals: dict = {}
            for pdf in batches:
                countries = search(tables, pdf["family"], pdf["key"])
                for name, n in pd.Series(countries, dtype=object).value_counts(dropna=False).items():
                    k = None if (name is None or (isinstance(name, float) and np.isnan(name))) else name
                    totals[k] = totals.get(k, 0) + int(n)
            yield pd.DataFrame(
                {
                    "country": pd.Series(list(totals.keys()), dtype=object),
                    "n": pd.Series(list(totals.values()), dtype="int64"),
                }
            )

        partial = staged.mapInPandas(per_partition, "country string, n long")
        return partial.groupBy("country").agg(F.sum("n").cast("long").alias(count_col))


def range_searcher():
    """Build the NumPy range search shipped inside UDF closures.

    It is created inside a function so that it travels with the closure and
    workers need not import this package.
    """
    unknown = UNKNOWN

    def search(tables: dict, family: pd.Series, key: pd.Series) -> np.ndarray:
        """Country per address by binary search in sorted disjoint ranges."""
        out = np.full(len(family), unknown, dtype=object)
        fam = family.to_numpy()
        present = key.notna().to_numpy()
        for f, (starts, ends, names) in tables.items():
            sel = np.flatnonzero((fam == f) & present)
            if sel.size == 0 or starts.size == 0:
                continue
            keys = np.array([bytes(key.iat[i]) for i in sel], dtype="S16")
            idx = np.searchsorted(starts, keys, side="right") - 1
            ok = idx >= 0
            hit = np.zeros(sel.size, dtype=bool)
            hit[ok] = keys[ok] <= ends[idx[ok]]
            out[sel[hit]] = names[idx[hit]]
        return out

    return search
