"""Tests for rule-based URL filtering. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from deskwatch.errors import ConfigurationError
from deskwatch.llm.__main__ import main
from deskwatch.llm.jobs import URL_RULES
from deskwatch.llm.url_filter import RULE_SCHEMA, TRIE_BYTES, classify_urls
from deskwatch.operators.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_records
from tests.llm import plain
from tests.llm.builders import read_sample_rows


def collect_url_verdicts(spark, urls, rules, **kwargs):
    pages = create_local_dataframe(
        spark, [(url,) for url in urls], "url string"
    ).withColumn("Verdict", F.lit("stale"))
    return collect_records(
        classify_urls(
            pages, create_local_dataframe(spark, rules, RULE_SCHEMA), **kwargs
        )
    )


def test_cli_classifies_sample_pages(spark, sample_dir, tmp_path):
    main(["url_verdicts", sample_dir, str(tmp_path / "verdicts")])
    pages = read_sample_rows(sample_dir, "pages")
    expected = [
        {"page_id": page["page_id"]} | plain.classify_url(page["url"], URL_RULES)
        for page in pages
    ]
    assert_same_rows(
        collect_records(spark.read.parquet(str(tmp_path / "verdicts"))), expected
    )


def test_longest_match_takes_precedence_and_hosts_match_whole_labels(spark):
    expected = {
        "https://Blog.EXAMPLE.org/en/148.html?x=/es/": "example.org/en/1",
        "http://example.org/en/2": "org/",
        "http://example.org/es": "org/",
        "http://badexample.org/es/1": "org/",
        "http://example.org/ES/#top": "org/",
        "http://example.org": None,
        "http://example.org:8080/es/": None,
        "http://a.com/de/\nx://b.org/": "com/de/",
        "http://" + "a." * 50_000 + "com/fr/" + "b/" * 50_000: "com/fr/",
        "example.org/es/": None,
        "": None,
        None: None,
    }
    results = collect_url_verdicts(spark, [*expected] * 2, URL_RULES)
    assert (
        len(results) == 2 * len(expected)
        and {row["url"]: row["rule"] for row in results} == expected
    )
    assert all(
        row == {"url": row["url"]} | plain.classify_url(row["url"], URL_RULES)
        for row in results
    )


@pytest.mark.parametrize("trie_bytes", [TRIE_BYTES, 30_000])
def test_random_rules_with_ties_match_reference_for_single_and_multiple_tries(
    spark, trie_bytes
):
    rng = random.Random(3)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))]
        )

    rules = [(*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = ["http://" + "".join(make_host_and_path()) for _ in range(400)]
    expected = [{"url": url} | plain.classify_url(url, rules) for url in urls]
    assert_same_rows(
        collect_url_verdicts(spark, urls, rules, trie_bytes=trie_bytes), expected
    )


def test_handles_empty_inputs_and_rejects_malformed_rules(spark):
    assert collect_url_verdicts(spark, [], URL_RULES) == []
    assert [
        row["verdict"]
        for row in collect_url_verdicts(spark, ["http://a.org/"], [], default="block")
    ] == ["block"]
    assert [
        row["rule"]
        for row in collect_url_verdicts(
            spark, ["http://a.org"], [("ORG", None, "block")]
        )
    ] == ["org"]
    for rule in (
        (None, "/", "allow"),
        ("org", "en", "allow"),
        ("org", "/", "maybe"),
        ("org", "/", None),
    ):
        with pytest.raises(ConfigurationError):
            collect_url_verdicts(spark, [], [rule])
