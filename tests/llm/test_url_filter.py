"""Test URL rule edge cases and the tree classifier on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from shopstream.llm import url_filter
from shopstream.llm.queries import URL_RULES
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    add_extra_columns,
    generate_words,
)
from tests.support.frames import make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.concurrent

LABELLED_URLS_SCHEMA = "url STRING, blocked BOOLEAN"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "X://A.Example.NET/en/A?x=/de/#y",
            "a.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?q=/en/", "example.net", "", None, "allow"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("a?b://É.org/fr/\n://c", "É.org", "/fr/\n://c", "org/fr/", "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_dataframe(
        spark, "page_id BIGINT, url STRING", enumerate(case[0] for case in cases)
    )
    model = url_filter.train(make_dataframe(spark, LABELLED_URLS_SCHEMA, []))
    classified_df = url_filter.classify_urls(
        add_extra_columns(pages_df, "host", "row", "fold"), URL_RULES, model
    )
    columns = ["page_id", "url", "host", "path", "rule", "verdict"]
    assert collect_sorted_tuples(classified_df, *columns) == [
        (page_id, *case) for page_id, case in enumerate(cases)
    ]
    assert_extra_columns_preserved(classified_df, "row", "fold")


def test_model_classifies_held_out_and_malformed_urls(spark):
    rng, rows = random.Random(0), []
    for _ in range(200):
        name, page = generate_words(rng, 2, 10**6)
        rows += [
            (f"https://{name}.{rng.choice(['example', 'test'])}/{page}.html", False),
            rng.choice(
                [
                    (f"https://{name}.invalid/{page}.html", True),
                    (f"http://{rng.getrandbits(40)}.test/{page}.html", True),
                    (
                        f"https://{name}.example/go?a=1&b=2&c={rng.getrandbits(60):x}",
                        True,
                    ),
                ]
            ),
        ]
    model = url_filter.train(
        make_dataframe(
            spark, LABELLED_URLS_SCHEMA, [*rows[:300], (None, True), ("x", None)]
        )
    )
    classified_df = url_filter.classify_urls(
        make_dataframe(spark, LABELLED_URLS_SCHEMA, rows[300:]), [], model
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 97

    malformed_urls = [
        None,
        "",
        "://",
        "http://" + "a." * 50_000 + "b" * 100_000 + "/." * 50_000,
    ]
    pages_df = add_extra_columns(
        make_dataframe(spark, "url STRING", zip(malformed_urls)),
        "features",
        "probability",
    )
    classified_df = url_filter.classify_urls(pages_df, URL_RULES, model)
    assert [
        0 < risk < 1 for (risk,) in collect_sorted_tuples(classified_df, "risk")
    ] == [True] * len(malformed_urls)
    assert_extra_columns_preserved(classified_df, "features", "probability")
    assert url_filter.classify_urls(pages_df.limit(0), URL_RULES, model).isEmpty()


def test_weak_labels_match_whole_words_and_exclude_policy_only_blocks(spark):
    hosts = [
        "casino-win.example.com",
        "roads.example.com",
        "shop.example.net",
        "ads.example.net",
    ]
    pages_df = make_dataframe(
        spark, "url STRING", [(f"http://{host}/",) for host in hosts]
    )
    labels_df = url_filter.build_weak_labels(pages_df, URL_RULES)
    actual = dict(
        collect_sorted_tuples(
            labels_df.select(
                url_filter.extract_host(col("url")).alias("host"), "blocked"
            )
        )
    )
    assert actual == {hosts[0]: True, hosts[1]: False, hosts[3]: True}


def test_entropy_is_in_bits_per_character(spark):
    entropy_columns = [
        url_filter.entropy(lit(text)) for text in ("", "aaaa", "ab😀\n", "aabc")
    ]
    assert tuple(spark.range(1).select(*entropy_columns).first()) == pytest.approx(
        (0, 0, 2, 1.5)
    )
