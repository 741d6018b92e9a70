"""URL allowlists and blocklists, implemented as a sort-merge range join using built-in Spark functions.

In reverse domain notation, a host is a prefix of all its subdomains, and keys that share a prefix form a contiguous
interval in sort order. Rules and URLs are therefore sorted together and matched with a sweep line that keeps a stack
of open intervals. The first pass matches each URL to rule hosts, and the second to those hosts' rule paths. Neither
side is broadcast or collected, so a host may have any number of URLs and rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayhouse.llm.common.columns import lower_ascii, text_or_empty
from assayhouse.llm.common.ranges import Ranges
from assayhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# UTF-8 never uses these two bytes, so they sort after everything that can follow a key.
_AFTER_POINT, _AFTER_INTERVAL = b"\xfe", b"\xff"


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return lower_ascii(F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if there is no host."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a small number of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<verdict string, host string, path string>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return page_id, url, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    A rule in ``rules`` (verdict, host, path) matches URLs on its host or any subdomain whose path starts with the
    rule's path. Hosts are compared as written, so a port is part of the host. The longest rule takes precedence, with
    ties broken by the longer host and then in favour of ``block``. If no rule matches, the verdict is ``default``.

    A null or malformed URL has an empty host and path and matches no rule. A null rule path is treated as empty, and
    rules without a host or verdict are ignored. Duplicate pages are preserved, and other columns are not read.
    """
    rules = materialize(_deduplicate_rules(rules))
    page = F.struct("page_id", "url").alias("page")

    rule_hosts = (
        rules.select("host_key")
        .distinct()
        .select(F.col("host_key").alias("key"), "host_key")
    )
    host_matches = materialize(
        match_prefixes(
            pages.select(_host_key(url_host("url")).alias("key"), page), rule_hosts
        )
    )

    probes = host_matches.select(
        "page", F.posexplode_outer("stack.host_key").alias("level", "host_key")
    )
    probes = probes.withColumn("key", _path_key(url_path("page.url"))).drop("host_key")
    rule_matches = match_prefixes(
        probes,
        rules.select(_path_key(F.col("path")).alias("key"), "rank", "rule", "verdict"),
    )

    best_matches = rule_matches.groupBy("page").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("best"),
        F.count_if(F.coalesce("level", F.lit(0)) == 0).alias("repeats"),
    )
    return best_matches.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        "page.*",
        url_host("page.url").alias("host"),
        url_path("page.url").alias("path"),
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each point's ``key`` with a ``stack`` of its matching ``prefixes``, whose ``key`` must be unique.

    The stack holds the prefixes' non-key columns, shortest prefix first. The key space is split into balanced range
    partitions that are swept in parallel, with each interval replicated to every range it overlaps. Points with equal
    keys are salted with a hash of their other columns to avoid skew.
    """
    key = F.col("key").cast("binary")
    point, entry = (F.struct(*df.drop("key").columns) for df in (points, prefixes))
    salt = F.unhex(F.hex(F.hash(point)))
    point_events = points.select(
        F.concat(key, F.lit(_AFTER_POINT), salt).alias("at"), point.alias("point")
    )
    ranges = Ranges.even(point_events.select("at").union(prefixes.select(key)), "at")

    end = F.concat(key, F.lit(_AFTER_INTERVAL))
    push = F.struct(key.alias("at"), F.lit(1).alias("step"), entry.alias("entry"))
    pop = F.struct(end.alias("at"), F.lit(-1).alias("step"), F.lit(None).alias("entry"))
    range_id = F.explode(F.sequence(ranges.number(key), ranges.number(end))).alias(
        "range"
    )
    interval_events = prefixes.select(
        range_id, F.array(push, pop).alias("edges")
    ).select("range", F.inline("edges"))

    window = (
        Window.partitionBy("range")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    height = F.coalesce(F.sum("step").over(window), F.lit(0)).cast("int")
    max_height = (
        interval_events.select(height.alias("height")).agg(F.max("height")).first()[0]
        or 1
    )
    # Each stack slot holds the entry most recently pushed at that height.
    slots = (
        F.when(F.col("height") == index + 1, F.col("entry"))
        for index in range(max_height)
    )
    stack = F.slice(
        F.array(*(F.last(slot, ignorenulls=True).over(window) for slot in slots)),
        1,
        "height",
    )

    events = point_events.withColumn("range", ranges.number(F.col("at"))).unionByName(
        interval_events, allowMissingColumns=True
    )
    with_stacks = (
        ranges.partition(events, "range")
        .withColumn("height", height)
        .withColumn("stack", stack)
    )
    return with_stacks.filter(F.col("step").isNull()).select("point.*", "stack")


def _host_key(host: Column) -> Column:
    """``www.example.com`` becomes ``com.example.www.``; the last dot keeps ``examples.com`` out of its parent."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(path: Column) -> Column:
    # "?" is a safe separator because it never appears in a URL's host or path.
    return F.concat(F.coalesce("host_key", F.lit("")), F.lit("?"), path)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    valid_rules = rules.filter((host != "") & F.col("verdict").isNotNull())
    strictest_verdict = F.max(F.struct(F.col("verdict") == BLOCK, "verdict")).verdict
    rule = F.concat("host", "path")
    return (
        valid_rules.groupBy(host.alias("host"), path.alias("path"))
        .agg(strictest_verdict.alias("verdict"))
        .select(
            _host_key(F.col("host")).alias("host_key"),
            "path",
            F.array(F.length(rule), F.length("host")).alias("rank"),
            rule.alias("rule"),
            "verdict",
        )
    )
