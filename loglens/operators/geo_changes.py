"""Differences between two IP-to-country databases.

Both databases are swept together along the address space: every first address of an
entry, and every address after its last, is a border where a country can change.
Addresses are 32 hexadecimal digits here (IPv4 mapped), so text order is address order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.ip import bits_of_hex, hex_of_bits, next_bits, with_ip_fields
from loglens.operators.geo import InvalidRangeTable, parse_networks
from loglens.operators.sweep import carry_forward
from loglens.storage import materialize

#: Stands for the address after the last one.
_BEYOND = "g"


def _after(address: Column) -> Column:
    return F.when(address == "f" * 32, _BEYOND).otherwise(hex_of_bits(next_bits(bits_of_hex(address))))


def _ahead_of(address: Column) -> Column:
    swapped = F.translate(bits_of_hex(address), "01", "10")
    return F.when(address == _BEYOND, "f" * 32).otherwise(hex_of_bits(F.translate(next_bits(swapped), "01", "10")))


def network_bounds(blocks: DataFrame) -> DataFrame:
    """(name, family, first, last, geo_id, sound) of CIDR networks."""
    parsed = parse_networks(blocks)
    bounds = {"first": F.lower(F.hex("range_start")), "last": F.lower(F.hex("range_end"))}
    return parsed.withColumns(bounds).select(F.col("network").alias("name"), "family", "first", "last", "geo_id", (F.col("valid_cidr") & F.col("host_bits_zero")).alias("sound"))


def range_bounds(ranges: DataFrame) -> DataFrame:
    """(name, family, first, last, geo_id, sound) of ranges given by two address literals."""
    parsed = with_ip_fields(with_ip_fields(ranges, "range_start", "a_", addr=False), "range_end", "b_", addr=False)
    bounds = {"first": F.lower(F.hex("a_ip_key")), "last": F.lower(F.hex("b_ip_key"))}
    sound = (F.col("a_family") == F.col("b_family")) & (F.col("first") <= F.col("last"))
    return parsed.withColumns(bounds).select(F.concat_ws(" to ", "range_start", "range_end").alias("name"), F.col("a_family").alias("family"), "first", "last", "geo_id", sound.alias("sound"))


def checked_bounds(bounds: DataFrame) -> DataFrame:
    """``bounds`` stored once; malformed or overlapping entries raise ``InvalidRangeTable``."""
    bounds = materialize(bounds)
    faulty = bounds.where(~F.coalesce("sound", F.lit(False))).select("name").limit(5).collect()
    if not faulty:
        # Of entries sorted by their first address, two neighbours overlap if any two do.
        held = bounds.select("name", "family", "first", "last", F.struct("family", "last").alias("held"))
        overlapping = (F.col("held_before.family") == F.col("family")) & (F.col("held_before.last") >= F.col("first"))
        faulty = carry_forward(held, ["family", "first", "last", "name"], ["held"]).where(overlapping).select("name").limit(5).collect()
    if faulty:
        raise InvalidRangeTable("IP range table rejected: " + ", ".join(str(r.name) for r in faulty))
    return bounds


def country_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Maximal runs of addresses whose country differs between two databases of bounds.

    Returns family, first, last, old_geo_id and new_geo_id. An address in no entry has a
    null country, as one in an entry without a country.
    """

    def borders(bounds: DataFrame, side: str) -> DataFrame:
        state = lambda opens, geo_id: F.struct(F.lit(opens).alias("opens"), geo_id.cast("long").alias("geo_id")).alias("state")
        opened = bounds.select("family", F.col("first").alias("at"), state(1, F.col("geo_id")))
        closed = bounds.select("family", _after(F.col("last")).alias("at"), state(0, F.lit(None)))
        return opened.union(closed).withColumn("side", F.lit(side))

    # Where one entry ends and the next begins, the beginning counts.
    both = borders(checked_bounds(old), "old").union(borders(checked_bounds(new), "new"))
    at = both.groupBy("family", "at").agg(*(F.max(F.when(F.col("side") == side, F.col("state"))).alias(side) for side in ("old", "new")))
    swept = carry_forward(at, ["family", "at"], ["old", "new"])
    pair = {when: F.struct(*(F.col(f"{side}_{when}.geo_id").alias(f"{side}_geo_id") for side in ("old", "new"))) for when in ("now", "before")}
    turns = swept.where(~pair["now"].eqNullSafe(pair["before"])).select("family", "at", F.struct("family", F.col("at").alias("first"), pair["now"].alias("pair")).alias("run"))
    # Each turn ends the run that began at the turn before it.
    ended = carry_forward(turns, ["family", "at"], ["run"]).where("run_before is not null")
    runs = ended.select("run_before.family", "run_before.first", _ahead_of(F.col("at")).alias("last"), "run_before.pair.*")
    return runs.where(~F.col("old_geo_id").eqNullSafe(F.col("new_geo_id")))


def with_requests(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``requests``: the sum of ``n`` over the addresses (family, ip_key, n) in each run, found by one sweep."""
    runs = materialize(runs)
    starts = runs.select("family", F.col("first").alias("at"), F.lit(0).alias("kind"), F.struct("family", "first", "last").alias("run"), F.lit(None).cast("long").alias("n"))
    addresses = counts.where("ip_key is not null").groupBy("family", F.lower(F.hex("ip_key")).alias("at")).agg(F.sum("n").alias("n"))
    points = starts.unionByName(addresses.withColumns({"kind": F.lit(1), "run": F.lit(None).cast(starts.schema["run"].dataType)}))
    within = (F.col("run_now.family") == F.col("family")) & (F.col("at") <= F.col("run_now.last"))
    found = carry_forward(points, ["family", "at", "kind"], ["run"]).where(F.col("n").isNotNull() & within)
    totals = found.groupBy("run_now.family", "run_now.first").agg(F.sum("n").alias("requests"))
    return runs.join(totals, ["family", "first"], "left").withColumn("requests", F.coalesce("requests", F.lit(0)))
