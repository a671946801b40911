import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tableaudit.llm.bloom import BlockedBloomFilter
from tableaudit.llm.jobs import URL_RULES, url_verdicts
from tableaudit.llm.url_filter import bare_host_and_path, classify_urls
from tableaudit.plans.equivalent_sql import get_equivalent_sql
from tests.llm.corpus import with_conflicting_columns, write_table
from tests.support.comparing import (
    assert_matches_sql,
    collect_by_key,
    get_physical_plan,
    collect_row_multiset,
)

RULE_SCHEMA = "rule string, verdict string"
# These URLs are synthetic test data.
CASES = {
    "https://Blog.Example.COM/en/1?x=/y#z": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.net:80/es/1": ("example.net:80", "/es/1", None, "allow"),
    "http://É.NET/fr/a\nb": ("É.net", "/fr/a\nb", "net/fr/", "block"),
    "x?://net/es/http://example.com/": (
        "net",
        "/es/http://example.com/",
        "net/es/",
        "block",
    ),
    "http://"
    + "a." * 5_000
    + "net"
    + "/es" * 5_000: ("a." * 5_000 + "net", "/es" * 5_000, "net/es/", "block"),
    "example.net/es/1": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def rules(frame):
    return frame(RULE_SCHEMA, list(URL_RULES.items()))


def test_applies_longest_matching_rule_to_every_row(frame, rules, as_if_large):
    pages_df = with_conflicting_columns(
        frame("url string", [(url,) for url in CASES] * 30), "host", "rule", "winner"
    )
    classified_df = classify_urls(pages_df, rules)
    assert classified_df.columns == [*pages_df.columns, "path", "verdict"]
    expected = {(url, *outcome, "winner"): 30 for url, outcome in CASES.items()}
    assert (
        collect_row_multiset(
            classified_df, "url", "host", "path", "rule", "verdict", "winner"
        )
        == expected
    )


def test_url_verdicts_matches_equivalent_sql_without_python_udfs(
    spark, frame, sample_dir, tmp_path
):
    edge_cases_dir = write_table(
        frame("page_id long, url string", list(enumerate(CASES))), tmp_path, "pages"
    )
    for data_dir in (sample_dir, edge_cases_dir):
        result_df = url_verdicts(spark, data_dir)
        assert_matches_sql(result_df, data_dir, get_equivalent_sql(url_verdicts))
        assert "Python" not in get_physical_plan(result_df)


def test_page_rule_requires_exact_match_after_url_normalization(frame):
    rules_df = frame(
        RULE_SCHEMA,
        [
            ("a.test/p", "allow"),
            ("a.test/p", "block"),
            ("b.test/", "block"),
            (None, "block"),
        ],
    )
    expected = {
        "http://user@A.test.:8080//p?q": "block",
        "http://b.test": "block",
        "http://a.test/page": "review",
        "http://b.test@c.test/": "review",
    }
    classified_df = classify_urls(
        frame("url string", [(url,) for url in expected]),
        rules_df,
        bare_host_and_path,
        "review",
    )
    assert collect_by_key(classified_df, "url", "verdict") == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(
        "id", F.concat(F.lit("key"), "id").alias("key")
    )
    hits_df = BlockedBloomFilter.of(keys_df.filter("id < 10000"), "key").possible_hits(
        keys_df, "key"
    )
    assert hits_df.filter("id < 10000").count() == 10_000
    assert 0 < hits_df.filter("id >= 10000").count() < 0.003 * 90_000


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = spark.range(4_000).select(
        "id", F.format_string("http://site%d.test/page", "id").alias("url")
    )
    rules_df = pages_df.filter("id % 2 = 0").select(
        F.substring("url", 8, 99).alias("rule"), F.lit("block").alias("verdict")
    )
    classified_df = classify_urls(pages_df, rules_df, bits_per_key=0.5)
    assert collect_row_multiset(classified_df.selectExpr("id % 2", "verdict")) == {
        (0, "block"): 2_000,
        (1, "allow"): 2_000,
    }


def test_pages_from_unlisted_hosts_bypass_shuffle(spark, frame, as_if_large):
    url = F.format_string("http://site%d.test/%d", F.col("id") % 1_000, "id")
    pages_df = spark.range(4_000, numPartitions=4).withColumn("url", url)
    classified_df = classify_urls(
        pages_df,
        frame(
            RULE_SCHEMA, [(f"site{site_id}.test/", "block") for site_id in range(10)]
        ),
    )
    assert classified_df.columns == ["id", "url", "host", "path", "rule", "verdict"]
    outcomes = collect_row_multiset(
        classified_df.selectExpr(
            "verdict", "spark_partition_id() = id DIV 1000 AS has_stayed"
        )
    )
    assert (
        outcomes.total() == 4_000
        and outcomes["block", False] == 40
        and outcomes["allow", True] > 3_900
    )


def test_handles_empty_pages_and_empty_rules(frame, rules):
    assert classify_urls(frame("url string", []), rules).isEmpty()
    assert (
        classify_urls(
            frame("url string", [("http://a.test/",)]), frame(RULE_SCHEMA, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_rules_are_normalized_like_urls(frame):
    rules_df = frame(
        RULE_SCHEMA,
        [(rule, "block") for rule in ("Example.COM/", " bad.org", "https://c.test/x/")],
    )
    urls = [
        "http://example.com/a",
        "http://bad.org/x",
        "http://c.test/x/y",
        "http://c.test/y",
    ]
    rule_by_url = collect_by_key(
        classify_urls(frame("url string", [(url,) for url in urls]), rules_df),
        "url",
        "rule",
    )
    assert [rule_by_url[url] for url in urls] == [
        "example.com/",
        "bad.org/",
        "c.test/x/",
        None,
    ]


@pytest.mark.parametrize(
    "entry", [("/no/host", "block"), ("a.test/page?id=1", "block"), ("a.test/", "deny")]
)
def test_rejects_invalid_rule(frame, entry):
    with pytest.raises(PySparkException, match="a rule needs a host"):
        classify_urls(frame("url string", []), frame(RULE_SCHEMA, [entry]))


def test_url_verdicts_matches_brute_force(spark, frame, tmp_path):
    rng = random.Random(0)
    parts = (
        ["http://", "://", ""],
        ["", "WWW.", "a.www.", "not"],
        ["example.com", "com", "x.net", "net.org"],
    )
    parts += ["", "/", "/en/", "/EN/", "/es/", "/fr"], ["", "a/b", "?/en/", "#x"]
    urls = ["".join(map(rng.choice, parts)) for _ in range(500)]

    def brute_force_classify(url):
        host, path = re.match(
            "([^/]*)(.*)", re.split("[?#]", url.partition("://")[2])[0]
        ).groups()
        rules = ((rule, *rule.partition("/")[::2]) for rule in URL_RULES)
        matches = (
            rule
            for rule, h, p in rules
            if f".{host.lower()}".endswith(f".{h}") and path.startswith(f"/{p}")
        )
        rule = max(matches, key=len, default=None)
        return host.lower(), path, rule, URL_RULES.get(rule, "allow")

    result_df = url_verdicts(
        spark,
        write_table(
            frame("page_id long, url string", enumerate(urls)), tmp_path, "pages"
        ),
    )
    assert collect_by_key(result_df, *result_df.columns) == dict(
        enumerate(map(brute_force_classify, urls))
    )
