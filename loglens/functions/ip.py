"""IP address parsing as Spark column expressions.

Spark has no IP type, so an address is normalised to a 32-character hex
string of its 128-bit value (IPv4 mapped into ::ffff:0:0/96). From that one
value we derive the family, a 16-byte big-endian binary key (binary compares
unsigned, so byte order is address order) and the canonical text.

Only literals are accepted: an IPv4 dotted quad (four numbers 0-255 of 1-3
digits) or an IPv6 literal (eight groups of 1-4 hex digits, one optional
``::``, an optional trailing dotted quad). Anything else - padding, lists,
host names, zone ids, CIDR, short forms such as ``1.2`` - is invalid and gives
null. Patterns end with ``\\z`` because Java's ``$`` accepts a trailing
newline.

Parsing is one flat expression whose parts each refer to the input only a
few times, so the optimizer can push filters through it (which inlines it)
without the expression growing. Everything runs in the JVM; no row is
shipped to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of the IPv4-mapped block ::ffff:0:0/96 as 24 hex digits.
MAPPED_PREFIX_HEX = "00000000000000000000ffff"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_QUAD = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_HEX = r"[0-9A-Fa-f]{1,4}"


def _v6_pattern() -> str:
    """Regex of IPv6 literals, built from the rule: eight groups, or at most
    seven around one ``::``, where a trailing dotted quad counts as two."""
    alts = [rf"(?:{_HEX}:){{7}}{_HEX}", rf"(?:{_HEX}:){{6}}{_QUAD}"]
    for left in range(8):
        room = 7 - left
        head = "" if left == 0 else rf"{_HEX}(?::{_HEX}){{{left - 1}}}"
        tails = []
        if room >= 1:
            tails.append(rf"{_HEX}(?::{_HEX}){{0,{room - 1}}}")
        if room >= 2:
            tails.append(rf"(?:{_HEX}:){{0,{room - 2}}}{_QUAD}")
        tail = f"(?:{'|'.join(tails)})?" if tails else ""
        alts.append(f"{head}::{tail}")
    return "^(?:" + "|".join(alts) + r")\z"


IPV4_RE = rf"^{_QUAD}\z"
IPV6_RE = _v6_pattern()


def _zero_run_table() -> dict[str, tuple[int, int]]:
    """For each 8-letter pattern of zero (z) and non-zero (n) groups, the
    1-based start and length of the run that RFC 5952 writes as ``::``: the
    longest run of at least two zero groups, the first one on ties."""
    table = {}
    for bits in range(256):
        flags = "".join("z" if bits >> (7 - i) & 1 else "n" for i in range(8))
        best = (0, 0)
        i = 0
        while i < 8:
            if flags[i] == "z":
                j = i
                while j < 8 and flags[j] == "z":
                    j += 1
                if j - i >= 2 and j - i > best[1]:
                    best = (i + 1, j - i)
                i = j
            else:
                i += 1
        if best[1]:
            table[flags] = best
    return table


_ZERO_RUNS = _zero_run_table()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_hex(c: Column | str) -> Column:
    """32 lower-case hex digits of the address (IPv4 mapped), null if invalid.

    One flat expression: validation by one regex per family, then the
    trailing dotted quad becomes two hex groups, ``::`` is expanded to the
    missing zero groups and every group is padded to four digits.
    """
    t = _col(c)
    v4hex = F.concat_ws("", F.transform(F.split(t, r"\."), lambda o: F.lpad(F.hex(o.cast("int")), 2, "0")))
    last = F.substring_index(t, ":", -1)
    quad = F.transform(F.split(last, r"\."), lambda o: o.cast("int"))
    quad_hex = F.format_string(
        "%04x:%04x",
        F.element_at(quad, 1) * 256 + F.element_at(quad, 2),
        F.element_at(quad, 3) * 256 + F.element_at(quad, 4),
    )
    before_last = F.substring(t, F.lit(1), F.length(t) - F.length(last))
    plain = F.when(last.contains("."), F.concat(before_last, quad_hex)).otherwise(t)
    explicit = F.size(F.filter(F.split(plain, ":"), lambda g: g != ""))
    expanded = F.when(
        plain.contains("::"),
        F.regexp_replace(
            F.regexp_replace(plain, F.lit("::"), F.concat(F.lit(":"), F.repeat(F.lit("0:"), F.lit(8) - explicit))),
            F.lit("^:|:$"),
            F.lit(""),
        ),
    ).otherwise(plain)
    v6hex = F.concat_ws("", F.transform(F.split(expanded, ":"), lambda g: F.lpad(g, 4, "0")))
    return F.lower(
        F.when(t.rlike(IPV4_RE), F.concat(F.lit(MAPPED_PREFIX_HEX), v4hex)).when(t.rlike(IPV6_RE), v6hex)
    )


def with_ip_hex(df: DataFrame, ip_col: str = "ip", out: str = "ip_hex") -> DataFrame:
    """Add ``out``: the hex form of the address in ``ip_col`` (see ``ip_hex``)."""
    return df.withColumn(out, ip_hex(ip_col))


def family_of_hex(h: Column) -> Column:
    """4 for addresses in ::ffff:0:0/96, else 6; null for a null hex."""
    return F.when(F.startswith(h, F.lit(MAPPED_PREFIX_HEX)), F.lit(4)).when(h.isNotNull(), F.lit(6))


def key_of_hex(h: Column) -> Column:
    """16-byte big-endian binary of the address."""
    return F.unhex(h)


def addr_of_hex(h: Column) -> Column:
    """Canonical text: a dotted quad for IPv4 (mapped included), RFC 5952 text
    for IPv6 (lower case, no leading zeros, the longest run of two or more zero
    groups - the first on ties - written as ``::``)."""
    v4 = F.concat_ws(".", *[F.conv(F.substring(h, 25 + 2 * i, 2), 16, 10) for i in range(4)])
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda i: F.regexp_replace(F.substring(h, i * 4 + 1, 4), "^0+(?=.)", ""),
    )
    flags = F.concat_ws("", F.transform(groups, lambda x: F.when(x == "0", "z").otherwise("n")))
    runs = F.create_map(*[F.lit(x) for k, (a, n) in _ZERO_RUNS.items() for x in (k, a * 10 + n)])
    run = F.element_at(runs, flags)
    start, length = F.floor(run / 10).cast("int"), (run % 10).cast("int")
    compressed = F.concat(
        F.concat_ws(":", F.slice(groups, F.lit(1), start - 1)),
        F.lit("::"),
        F.concat_ws(":", F.slice(groups, start + length, F.lit(8))),
    )
    v6 = F.when(run.isNull(), F.concat_ws(":", groups)).otherwise(compressed)
    return F.when(F.startswith(h, F.lit(MAPPED_PREFIX_HEX)), v4).when(h.isNotNull(), v6)


def with_addr_text(df: DataFrame, hex_col: str, out: str = "addr") -> DataFrame:
    """Add the canonical text (see ``addr_of_hex``) of the address in ``hex_col``."""
    return df.withColumn(out, addr_of_hex(F.col(hex_col)))


def with_ip_fields(df: DataFrame, ip_col: str = "ip", prefix: str = "", addr: bool = True) -> DataFrame:
    """Append ``{prefix}family``, ``{prefix}ip_key`` and (with ``addr``)
    ``{prefix}addr``, all derived from one parse of ``ip_col``."""
    tmp = f"__{prefix}ip_hex"
    out = with_ip_hex(df, ip_col, tmp)
    h = F.col(tmp)
    cols = {f"{prefix}family": family_of_hex(h), f"{prefix}ip_key": key_of_hex(h)}
    if addr:
        cols[f"{prefix}addr"] = addr_of_hex(h)
    return out.withColumns(cols).drop(tmp)


# ---------------------------------------------------------------- bit strings
# Network arithmetic (prefix masks, range ends, adjacency) works on the
# 128-character bit string of an address; it is only used on the small
# IP-to-country table.

def bits_of_hex(h: Column) -> Column:
    return F.concat_ws(
        "",
        F.transform(
            F.sequence(F.lit(1), F.lit(32)),
            lambda i: F.lpad(F.conv(F.substring(h, i, 1), 16, 2), 4, "0"),
        ),
    )


def hex_of_bits(b: Column) -> Column:
    return F.lower(
        F.concat_ws(
            "",
            F.transform(
                F.sequence(F.lit(0), F.lit(31)),
                lambda i: F.conv(F.substring(b, i * 4 + 1, 4), 2, 16),
            ),
        )
    )


def next_bits(b: Column) -> Column:
    """Bit string of the address right after ``b`` (null past the last address)."""
    trailing_ones = F.length(F.regexp_extract(b, "1*$", 0))
    n = F.length(b)
    return F.when(
        trailing_ones < n,
        F.concat(
            F.substring(b, F.lit(1), n - trailing_ones - 1),
            F.lit("1"),
            F.repeat(F.lit("0"), trailing_ones),
        ),
    )
