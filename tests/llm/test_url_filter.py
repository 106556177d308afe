"""All URLs here are synthetic."""

import pytest

from tellerlens.llm.queries import SITE_RULES
from tellerlens.llm.url_filter import Rule, TermBlocklist, classify_urls
from tellerlens.runtime import create_local_df
from tests.llm.corpus import with_extra_columns
from tests.support import assert_same_rows


def run_url_filter(spark, urls, *filter_args):
    pages_df = create_local_df(spark, [(url,) for url in urls], "url string")
    return classify_urls(
        with_extra_columns(pages_df, "host", "rule", "verdict", "kept"), *filter_args
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("http://Casino.COM/x", "casino.com", "/x", "com/", "allow"),
        (
            "http://example.com/en/1?a=/b",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/#x",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/es/\n", "net", "/es/\n", "net/es/", "block"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://casino.com?to=http://b.com/", "casino.com", "", None, "block"),
        ("http://ÉX.org#/a", "Éx.org", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(spark, [row[0] for row in expected], SITE_RULES)
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert "kept" in result_df.columns


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = [
        ("http://best-CASINO777.example/", "block", ["casino"], []),
        ("http://example.org/?q=%70orn", "block", ["porn"], []),
        ("http://example.org/" + "a/" * 200_000 + "warez", "block", ["warez"], []),
        ("http://cheappills.example/", "block", [], ["cheap", "pills"]),
        ("http://poker.example/bets", "block", [], ["bets", "poker"]),
        ("http://example.org/sex-education/sex/sex", "allow", [], ["sex"]),
        ("http://example.org/free-download", "allow", [], ["download", "free"]),
        ("http://essex.example/specialist/alphabets/roads", "allow", [], []),
        ("http://example.org/écasino/freesextant", "allow", [], []),
    ]
    result_df = run_url_filter(spark, [row[0] for row in expected])
    assert_same_rows(
        result_df.select("url", "verdict", "strict_terms", "soft_terms"), expected
    )


def test_supports_custom_blocklist_and_blocks_on_tied_rules(spark):
    urls = ["http://a.org/red-green", "http://a.org/red", "http://b.org/casino"]
    blocklist = TermBlocklist(
        frozenset(), {"red": 9.0, "green": 0.5}, min_soft_weight=1.0
    )
    assert [
        row.verdict for row in run_url_filter(spark, urls, [], blocklist).collect()
    ] == [
        "block",
        "allow",
        "allow",
    ]
    tied_rules = [Rule("allow", "b.org", "/"), Rule("block", "b.org", "/")]
    actual = run_url_filter(
        spark, urls, tied_rules, TermBlocklist(frozenset(), {})
    ).collect()
    assert [row.verdict for row in actual] == ["allow", "allow", "block"]
    with pytest.raises(ValueError, match="neither"):
        run_url_filter(spark, urls, [Rule("maybe", "org", "/")])
