"""Firewall networks that hold bots and no other client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.ip import addr_of_hex, bits_of_hex, family_of_hex, hex_of_bits, with_ip_hex
from loglens.operators.logs import DEFAULT_BOT_THRESHOLD, client_profiles

#: Hex digits that all addresses of the largest allowed networks share: /24 for IPv4 (mapped into IPv6), /48 for IPv6.
_V4_DIGITS, _V6_DIGITS = 30, 12


def _shared_bits(a: Column, b: Column) -> Column:
    """Leading bits that two different addresses, as 32 hex digits, have in common; null if one is null."""

    def differing(first: int) -> Column:
        halves = [F.conv(F.substring(c, first, 16), 16, -10).cast("long") for c in (a, b)]
        return halves[0].bitwiseXOR(halves[1])

    high, low = differing(1), differing(17)
    return F.when(high != 0, 64 - F.length(F.bin(high))).otherwise(128 - F.length(F.bin(low)))


def bot_blocklist(log: DataFrame, threshold: int = DEFAULT_BOT_THRESHOLD) -> DataFrame:
    """The fewest networks that cover all bots and no other client: network, bots, requests.

    An address is a bot if ``threshold`` requests fall into one of its minutes. Its
    network is the largest without a client to spare, which depends only on the nearest
    such clients below and above it; at most a /24 or, for IPv6, a /48.
    """
    texts = with_ip_hex(client_profiles(log, threshold), "ip", "address").where("address is not null")
    clients = texts.groupBy("address").agg(F.bool_or("is_bot").alias("is_bot"), F.sum("total_requests").alias("requests"))
    v4 = family_of_hex(F.col("address")) == 4
    clients = clients.withColumns({"v4": v4, "block": F.when(v4, F.substring("address", 1, _V4_DIGITS)).otherwise(F.substring("address", 1, _V6_DIGITS))})
    spared, block = F.when(~F.col("is_bot"), F.col("address")), Window.partitionBy("v4", "block")
    # Both read up to the current row, which keeps time proportional to the clients of a block.
    below, above = F.max(spared).over(block.orderBy("address")), F.min(spared).over(block.orderBy(F.desc("address")))
    bots = clients.withColumns({"below": below, "above": above}).where("is_bot")
    own = F.col("address")
    least = F.when(F.col("v4"), 4 * _V4_DIGITS).otherwise(4 * _V6_DIGITS)
    bots = bots.withColumn("length", F.greatest(least, _shared_bits(own, F.col("below")) + 1, _shared_bits(own, F.col("above")) + 1))
    bits = F.rpad(F.substring(bits_of_hex(own), F.lit(1), F.col("length")), 128, "0")
    networks = bots.groupBy("v4", "length", hex_of_bits(bits).alias("start")).agg(F.count("*").alias("bots"), F.sum("requests").alias("requests"))
    shown = F.when(F.col("v4"), F.col("length") - 96).otherwise(F.col("length"))
    return networks.select(F.concat_ws("/", addr_of_hex(F.col("start")), shown).alias("network"), "bots", "requests")
