"""Tests for exact Bloom filter cascade membership and longest-match URL rules. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, expr

from meterhouse.llm.bloom_cascade import build_cascades
from meterhouse.llm.queries import URL_RULES, url_verdicts
from meterhouse.llm.urls import (
    ALLOW,
    BLOCK,
    filter_urls,
    find_hosts_by_keyword,
    build_rule_table,
)
from meterhouse.sources.datasets import read_input
from meterhouse.sources.frames import create_small_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import match_url_rule
from tests.llm.corpus import with_clashing_columns

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://telecom/",
        "x://./",
    ),
    *(
        "HTTP://WWW.Example.COM/en/A",
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/",
    ),
    *(
        "http://example.com/EN/",
        "http://example.com/en",
        "http://example.com?/en/",
        "http://example.com:80/en/",
    ),
    *(
        "http://É.net/fr/é\n#x",
        "a?b://net/es/://com/",
        "http://" + "a." * 20_000 + "net/es/" + "x" * 50_000,
    ),
]


def pages(spark, urls):
    return create_small_df(spark, list(enumerate(urls)), "page_id long, url string")


def expected_verdict(page_id, url):
    host, path, rule, verdict = match_url_rule(url, URL_RULES)
    return page_id, host, path, rule, verdict or ALLOW


def test_cascade_is_exact_on_its_universe_despite_high_filter_error_rate(spark):
    universe_df = spark.range(0, 3000, numPartitions=2).withColumn(
        "key", col("id").cast("string")
    )
    (cascade,) = build_cascades(
        universe_df.filter("id % 3 = 0"), universe_df, error_rate=1 / 4
    )
    assert len(cascade.levels) > 3
    assert universe_df.filter(cascade.levels[0].may_hold(col("key"))).count() > 1000
    assert universe_df.filter(
        cascade.contains(col("key")) != (col("id") % 3 == 0)
    ).isEmpty()


def test_splitting_keys_across_cascades_preserves_verdicts(spark):
    keys_df = spark.range(10).toDF("key")
    assert len(list(build_cascades(keys_df, keys_df, max_keys=4))) == 3
    verdicts_df = filter_urls(
        pages(spark, EDGE_CASE_URLS), build_rule_table(spark, URL_RULES), max_keys=2
    )
    assert_same_rows(
        verdicts_df.drop("listed_host"),
        [expected_verdict(*page) for page in enumerate(EDGE_CASE_URLS)],
    )


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []], ids=["odd", "none"])
def test_handles_edge_case_pages(spark, urls):
    rows = [(page_id, url) for url in urls for page_id in (1, 1, None)]
    pages_df = with_clashing_columns(
        create_small_df(spark, rows, "page_id long, url string")
    )
    verdicts_df = filter_urls(
        pages_df, build_rule_table(spark, URL_RULES), find_hosts_by_keyword(pages_df)
    )
    assert_same_rows(
        verdicts_df.drop("listed_host"), [expected_verdict(*row) for row in rows]
    )


def test_rules_override_blocklist_and_ties_resolve_to_block(spark):
    urls = [
        "http://m.casino-x.org/a",
        "http://m.casino-x.org/help",
        "http://occasinoal.org/",
        "http://tie.org/",
    ]
    rules = [
        (ALLOW, "org", "/help"),
        (ALLOW, "tie.org", "/"),
        (BLOCK, "TIE.org", "/"),
        (BLOCK, None, "/"),
    ]
    blocklist_df = find_hosts_by_keyword(pages(spark, ["http://casino-x.org", urls[2]]))
    verdicts_df = filter_urls(
        pages(spark, urls), build_rule_table(spark, rules), blocklist_df
    )
    assert collect_rows(verdicts_df.select("rule", "verdict", "listed_host")) == [
        (None, BLOCK, "casino-x.org"),
        ("org/help", ALLOW, None),
        (None, ALLOW, None),
        ("tie.org/", BLOCK, None),
    ]


def test_allows_urls_when_rule_table_is_empty(spark):
    assert (
        filter_urls(pages(spark, ["http://a.org/"]), build_rule_table(spark, []))
        .first()
        .verdict
        == ALLOW
    )


def test_computes_sample_verdicts_without_join(spark, sample_dir, capsys):
    verdicts_df = url_verdicts(spark, sample_dir)
    urls = dict(
        read_input(spark, sample_dir, "pages").select("page_id", "url").collect()
    )
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", expr("if(listed_host IS NULL, verdict, 'allow')")
    ).drop("listed_host")
    assert_same_rows(
        rule_verdicts_df, [expected_verdict(*page) for page in urls.items()]
    )
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert not any(token in plan for token in ("Join", "Exchange", "html"))
