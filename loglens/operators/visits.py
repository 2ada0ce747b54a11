"""What clients do in the shop: pages opened together, visits and their steps, return visits."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.ip import with_ip_fields
from loglens.functions.time import utc_date
from loglens.operators.counting import top_k_per_group

#: Products of one client that a task pairs with each other at a time.
PAIRED_PRODUCTS = 1000
#: Requests that a task puts in order, about.
REQUESTS_PER_TASK = 250_000
#: Steps of a purchase, in order: a page prefix or a whole page.
PRODUCT, CART, CHECKOUT = "/p/", "/cart", "/checkout"


def page(uri: Column | str) -> Column:
    """A request's page: its URI before the first ``?``."""
    return F.substring_index(uri, "?", 1)


def opened_together(seen: DataFrame, k: int) -> DataFrame:
    """For each product the ``k`` others that most of its clients opened too.

    ``seen`` has one row per client (``ip``) and product. Returns product, rank,
    other_product and clients. A client with very many products is cut into blocks, and
    tasks pair two blocks at a time; each pair is counted once and then read both ways.
    """
    blocks = seen.groupBy("ip").agg(F.count("*").alias("products")).where("products > 1").select("ip", F.ceil(F.col("products") / PAIRED_PRODUCTS).cast("int").alias("blocks"))
    dealt = seen.join(blocks, "ip").withColumn("own", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    dealt = dealt.select("ip", "product", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    left = dealt.toDF("ip", "a", "low", "high")
    right = dealt.toDF("ip", "b", "high", "low")
    pairs = left.join(right, ["ip", "low", "high"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("clients"))
    both = F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("other_product")), F.struct(F.col("b").alias("product"), F.col("a").alias("other_product"))))
    ranked = top_k_per_group(pairs.select(both.alias("pair"), "clients").select("pair.*", "clients"), ["product"], "clients", ["other_product"], k)
    return ranked.select("product", "rank", "other_product", "clients")


def numbered_visits(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``visit`` to spans of activity (ip, first and last second): a new number after more than ``gap_seconds`` of silence."""
    in_order = Window.partitionBy("ip").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_seconds, F.lit(True)).cast("int")
    visit = F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spans.withColumn("begins", begins).withColumn("visit", visit).drop("begins")


def visit_steps(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each client and how far each got towards a purchase.

    ``requests`` has ip, event_ts (whole seconds) and uri. Returns ip, visit_start and
    step: 0, or 1 for a product page, 2 for the cart after it, 3 for the checkout after
    that. Requests of one second count in any order. A client's requests are reduced to
    one row per minute before they are put in order, so a busy client costs no more rows
    than the log has minutes.
    """
    if gap_seconds < 60:
        raise ValueError("gap_seconds must be at least 60")
    path = page("uri")
    opened = F.when(path.startswith(PRODUCT), 1).when(path == CART, 2).when(path == CHECKOUT, 4).otherwise(0)
    timed = requests.where("ip is not null and event_ts is not null").select("ip", F.unix_seconds("event_ts").alias("second"), opened.alias("opened"))
    seconds = timed.groupBy("ip", "second").agg(F.bit_or("opened").alias("opened"))
    steps = F.array_sort(F.collect_list(F.when(F.col("opened") > 0, F.struct("second", "opened"))))
    minutes = seconds.groupBy("ip", F.floor(F.col("second") / 60).alias("minute")).agg(F.min("second").alias("first"), F.max("second").alias("last"), steps.alias("steps"))
    visits = numbered_visits(minutes, gap_seconds).groupBy("ip", "visit").agg(F.min("first").alias("first"), F.array_sort(F.flatten(F.collect_list("steps"))).alias("steps"))

    def further(step: Column, second: Column) -> Column:
        for reached, flag in ((1, 1), (2, 2), (3, 4)):
            step = F.when((step == reached - 1) & (second.opened.bitwiseAND(flag) != 0), reached).otherwise(step)
        return step

    return visits.select("ip", F.timestamp_seconds("first").alias("visit_start"), F.aggregate("steps", F.lit(0), further).alias("step"))


def funnel(visits: DataFrame) -> DataFrame:
    """Visits per UTC start date, and how many of them reached each step."""
    reached = [F.count_if(F.col("step") >= n).alias(f"{name}_visits") for n, name in enumerate(("product", "cart", "checkout"), 1)]
    return visits.groupBy(utc_date("visit_start").alias("visit_date")).agg(F.count("*").alias("visits"), *reached)


def retention(requests: DataFrame) -> DataFrame:
    """Clients seen again on each day after their first: first_date, days_later, clients, share.

    ``requests`` has ip and event_ts. It is reduced to one row per address text and day
    before addresses are parsed, and to one row per client and day before first days are
    found.
    """
    texts = requests.select("ip", utc_date("event_ts").alias("day")).where("ip is not null and day is not null").distinct()
    days = with_ip_fields(texts, addr=False).where("ip_key is not null").groupBy("ip_key").agg(F.min("day").alias("first_date"), F.collect_set("day").alias("days"))
    later = days.select("first_date", F.explode("days").alias("day")).select("first_date", F.date_diff("day", "first_date").alias("days_later"))
    counted = later.groupBy("first_date", "days_later").agg(F.count("*").alias("clients"))
    all_clients = F.max(F.when(F.col("days_later") == 0, F.col("clients"))).over(Window.partitionBy("first_date"))
    return counted.withColumn("share", F.col("clients") / all_clients)


def traffic_sources(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits, their clients and the visits that open the checkout, per referring site.

    ``requests`` has record_id, arrival_ts, ip, event_ts, uri and referrer. A visit
    belongs to the site of its first request; site is null without a referring host.
    Copies of a record change nothing. Requests are reduced to one row per client and
    minute before they are put in order.
    """
    if gap_seconds < 60:
        raise ValueError("gap_seconds must be at least 60")
    host = F.translate(F.regexp_extract("referrer", r"(?s)^.*?://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    timed = requests.where("ip is not null and event_ts is not null").withColumns({"second": F.unix_seconds("event_ts"), "site": F.nullif(host, F.lit(""))})
    minutes = timed.groupBy("ip", F.floor(F.col("second") / 60).alias("minute")).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.min_by("site", F.struct("second", "arrival_ts", "record_id")).alias("site"),
        F.coalesce(F.bool_or(page("uri") == CHECKOUT), F.lit(False)).alias("checkout"),
    )
    visits = numbered_visits(minutes, gap_seconds).groupBy("ip", "visit").agg(F.min_by("site", "first").alias("site"), F.bool_or("checkout").alias("checkout"))
    clients = visits.groupBy("site", "ip").agg(F.count("*").alias("visits"), F.count_if("checkout").alias("checkout_visits"))
    return clients.groupBy("site").agg(F.sum("visits").alias("visits"), F.count("*").alias("clients"), F.sum("checkout_visits").alias("checkout_visits"))


def page_transitions(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often each page follows another within a visit: page, next_page, transitions, share.

    ``requests`` has record_id, arrival_ts, ip, event_ts and uri; copies of a record count
    once. A null page stands for the entry to the shop, a null next_page for the exit.
    Requests are put in order per client and hour, so a busy client is split into as many
    parts as the log has hours; only the first and last page of each part are then linked.
    The number of tasks follows the log, so none needs more memory when it grows.
    """
    second = F.unix_seconds("event_ts")
    timed = requests.where("ip is not null and event_ts is not null")
    timed = timed.select("ip", F.floor(second / 3600).alias("hour"), second.alias("second"), "arrival_ts", "record_id", page("uri").alias("page"))
    tasks = requests.count() // REQUESTS_PER_TASK + 1
    records = timed.repartition(tasks, "ip", "hour").distinct()  # one shuffle serves the copies and the order
    moment = ["second", "arrival_ts", "record_id"]
    in_hour = Window.partitionBy("ip", "hour").orderBy(*moment)
    begins = F.coalesce(F.col("second") - F.lag("second").over(in_hour) > gap_seconds, F.lit(True)).cast("int")
    runs = records.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    shown = runs.where("page is not null")
    before = F.lag("page").over(Window.partitionBy("ip", "hour", "run").orderBy(*moment))
    within = shown.select(before.alias("page"), F.col("page").alias("next_page")).where("page is not null")

    at = F.when(F.col("page").isNotNull(), F.struct(*moment))
    ends = [F.min_by("page", at).alias("first_page"), F.max_by("page", at).alias("last_page")]
    spans = numbered_visits(runs.groupBy("ip", "hour", "run").agg(F.min("second").alias("first"), F.max("second").alias("last"), *ends), gap_seconds)
    in_visit = Window.partitionBy("ip", "visit").orderBy("first")
    linked = spans.where("first_page is not null").withColumns({"before": F.lag("last_page").over(in_visit), "after": F.lead("first_page").over(in_visit)})
    entry = F.struct(F.col("before").alias("page"), F.col("first_page").alias("next_page"))
    leave = F.struct(F.col("last_page").alias("page"), F.lit(None).cast("string").alias("next_page"))
    between = linked.select(F.inline(F.when(F.col("after").isNull(), F.array(entry, leave)).otherwise(F.array(entry))))

    counted = within.unionByName(between).groupBy("page", "next_page").agg(F.count("*").alias("transitions"))
    return counted.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("page")))


def search_phrase(uri: Column | str) -> Column:
    """What a request searches for: its first ``q`` parameter, decoded, ASCII letters in lower case, single spaces.

    Null if there is none, it is empty, or its percent codes aren't valid UTF-8.
    """
    query = F.regexp_extract(uri, r"(?s)^[^?]*\?(.*)", 1)
    raw = F.translate(F.substring(F.get(F.filter(F.split(query, "&"), lambda p: p.startswith("q=")), F.lit(0)), 3, 2**31 - 1), "+", " ")
    parts = F.regexp_extract_all(raw, F.lit("%[0-9A-Fa-f]{2}|[^%]+"), F.lit(0))
    octets = F.array_join(F.transform(parts, lambda p: F.when(p.startswith("%"), F.substring(p, 2, 2)).otherwise(F.hex(p))), "")
    text = F.try_validate_utf8(F.unhex(octets).cast("string"))
    tidy = F.trim(F.regexp_replace(F.translate(text, ascii_uppercase, ascii_lowercase), " +", " "))
    return F.when(~raw.rlike("%(?![0-9A-Fa-f]{2})"), F.nullif(tidy, F.lit("")))


def search_phrases(requests: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Searches per phrase, their clients, and those that a look at a product follows.

    ``requests`` has record_id, ip, event_ts (whole seconds) and uri; copies of a record
    count once. A product page counts if the same client opens it later than the search,
    by at most ``within_seconds``. Time is cut into slices of that length, and a product
    view is also put into the slice before its own, so each slice of a client is solved alone.
    """
    timed = requests.where("ip is not null and uri is not null and event_ts is not null").withColumn("second", F.unix_seconds("event_ts"))
    piece = F.floor(F.col("second") / within_seconds)
    found = timed.withColumn("phrase", search_phrase("uri")).where("phrase is not null").select("record_id", "ip", "second", "phrase").distinct()
    searches = found.groupBy("ip", "second", "phrase").agg(F.count("*").alias("searches")).withColumn("slice", piece)
    views = timed.where(F.col("uri").startswith(PRODUCT)).select("ip", "second").distinct().withColumn("slice", F.explode(F.array(piece, piece - 1)))
    later = Window.partitionBy("ip", "slice").orderBy(F.desc("second")).rangeBetween(Window.unboundedPreceding, -1)
    view = F.min(F.when(F.col("phrase").isNull(), F.col("second"))).over(later)
    both = searches.unionByName(views, allowMissingColumns=True).withColumn("view", view).where("phrase is not null")
    followed = F.when(F.col("view") - F.col("second") <= within_seconds, F.col("searches")).otherwise(0)
    clients = both.groupBy("phrase", "ip").agg(F.sum("searches").alias("searches"), F.sum(followed).alias("followed"))
    return clients.groupBy("phrase").agg(F.sum("searches").alias("searches"), F.count("*").alias("clients"), F.sum("followed").alias("followed"))
