"""Test URL classification against hand-written cases, and the automaton against regexes. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortree.llm.queries import SITE_RULES
from cohortree.llm.urls import ALLOW, BLOCK, RuleAutomaton, Rule, classify_urls
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_rows, make_df

GLOB_RULES = st.builds(
    Rule,
    st.just(BLOCK),
    st.text("ab.*", max_size=5),
    st.text("ab/*", max_size=4).map("/{}".format),
)
HOSTS_AND_PATHS = st.tuples(
    st.text("ab.", max_size=7), st.text("ab/.", max_size=6).map("/{}".format)
)
LONG_STRING = "a" * 20_000
CASES = {
    "https://WWW.Example.COM/en/x?q=/#f": (
        "www.example.com",
        "/en/x",
        "www.example.com/en/",
        ALLOW,
        None,
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
        None,
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
        None,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW, None),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW, None),
    "http://example.com?/en/": ("example.com", "", None, ALLOW, None),
    "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, ALLOW, None),
    "x?y://É.net/es/\n://z": ("É.net", "/es/\n://z", "net/es/", BLOCK, None),
    "http://net:80/fr/": ("net:80", "/fr/", None, ALLOW, None),
    "http://casino.com/": ("casino.com", "/", "com/", ALLOW, None),
    "http://my-casino.org": ("my-casino.org", "", None, BLOCK, "*casino*"),
    "http://a.org/casino": ("a.org", "/casino", None, ALLOW, None),
    f"http://{LONG_STRING}.net/fr/": (
        f"{LONG_STRING}.net",
        "/fr/",
        "net/fr/",
        BLOCK,
        None,
    ),
    **dict.fromkeys([None, "", "example.com/en/", "://"], ("", "", None, ALLOW, None)),
}


def make_pages_df(spark, rows):
    return with_colliding_columns(make_df(spark, rows, "page_id long, url string"))


def test_classifies_urls(spark):
    rows = [*enumerate(CASES), (None, ""), (None, "")]
    classified_df = classify_urls(
        make_pages_df(spark, rows), SITE_RULES, fallback=[Rule(BLOCK, "*casino*")]
    )
    assert_same_rows(classified_df, [(page_id, *CASES[url]) for page_id, url in rows])


def test_blocks_on_tie_and_uses_default_when_no_rule_matches(spark):
    pages_df = make_pages_df(spark, [(1, "http://ab.org/")])
    assert (
        classify_urls(pages_df, [Rule(ALLOW, "a*.org"), Rule(BLOCK, "*b.org")]).first()[
            "verdict"
        ]
        == BLOCK
    )
    assert classify_urls(pages_df, [], default=BLOCK).first()["verdict"] == BLOCK
    assert classify_urls(make_pages_df(spark, []), SITE_RULES).isEmpty()


def test_rejects_malformed_rule():
    with pytest.raises(ValueError):
        Rule(BLOCK, "example.com/en/")


@settings(max_examples=200, deadline=None)
@given(st.lists(GLOB_RULES, max_size=30), st.lists(HOSTS_AND_PATHS, max_size=20))
def test_automaton_returns_first_matching_rule(rules, urls):
    def matches_rule(rule, host, path):
        host_regex, path_regex = (
            re.escape(part).replace(r"\*", ".*") for part in (rule.host, rule.path)
        )
        return re.fullmatch(rf"(.*\.)?{host_regex}", host) and re.match(
            path_regex, path
        )

    expected = [
        next(
            (i for i, rule in enumerate(rules) if matches_rule(rule, *url)), len(rules)
        )
        for url in urls
    ]
    assert (
        RuleAutomaton(rules)
        .first_match(pa.array(map("?".join, urls), pa.string()))
        .tolist()
        == expected
    )
