import random
import re

from pyspark.sql import functions as F

from assayhouse.llm.queries import URL_RULES
from assayhouse.llm.url_rules import apply_url_rules, create_rule_table, match_prefixes
from tests.llm.support import lower_ascii, with_conflicting_columns
from tests.support import bag, make_df, get_physical_plan, collect_rows

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def brute_force_rule_match(url, rules):
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = lower_ascii(host)
    matching_rules = [
        (
            len(rule_host + rule_path),
            len(rule_host),
            verdict == "block",
            rule_host + rule_path,
            verdict,
        )
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_apply_url_rules_on_known_urls(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/EN/": ("www.example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/es/a://b": ("net", "/es/a://b", "net/es/", "block"),
        "http://É.network/es/": ("É.network", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, list(enumerate(expected)))
    )
    result_df = apply_url_rules(pages_df, create_rule_table(spark, URL_RULES))
    assert {url: tuple(rest) for _, url, *rest in collect_rows(result_df)} == expected
    assert not re.search("Python|Join", get_physical_plan(result_df))


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(7)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(
            rng.choices(["/", "/a", "/b", "/a\U0010ffff", "/\0"], k=rng.randint(0, 4))
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(400)
    ]
    pages = [
        (rng.choice([None, i]), f"http://{random_host()}{random_path()}")
        for i in range(1500)
    ]
    pages += pages[:100] + [(1, "http://" + "a." * 5000 + "b" + "/a" * 5000)]
    ignored_rules = [(None, "a", "/"), ("block", None, "/"), ("block", "", "")]
    result_df = apply_url_rules(
        make_df(spark, PAGES, pages), make_df(spark, RULES, rules + ignored_rules)
    )
    assert bag(collect_rows(result_df)) == bag(
        (page_id, url, *brute_force_rule_match(url, rules)) for page_id, url in pages
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr("'abc' AS key", "id")
    matched_df = match_prefixes(
        skewed_df,
        make_df(
            spark,
            "key string, name string",
            [("ab", "inner"), ("a", "outer"), ("abd", "beside")],
        ),
    )
    partition_counts = collect_rows(
        matched_df.groupBy(F.spark_partition_id(), "stack.name").count()
    )
    assert all(
        names == ["outer", "inner"] and count < 2000
        for _, names, count in partition_counts
    )


def test_empty_rules_use_default_verdict(spark):
    result_df = apply_url_rules(
        make_df(spark, PAGES, [(1, "http://a/")]),
        create_rule_table(spark, []),
        default="block",
    )
    assert collect_rows(result_df, "rule", "verdict") == [(None, "block")]
