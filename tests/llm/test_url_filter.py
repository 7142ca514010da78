"""Check that glob matching agrees with regexes and the longest site rule takes precedence."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightkeep.llm.globs import GlobAutomaton, escape
from nightkeep.llm.queries import SITE_RULES
from nightkeep.llm.url_filter import SiteRule, apply_url_rules
from nightkeep.sources.scratch import create_local_df
from tests.llm.support import collect_multiset, with_conflicting_columns

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
PATTERNS = st.lists(st.sampled_from([*"ab/😀?*", "**", r"\*"]), max_size=9).map("".join)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string")
    )


def match_glob(pattern, text):
    tokens = re.findall(r"\\.|\*\*|.", pattern)
    regex = "".join(GLOB_TO_REGEX.get(token, re.escape(token[-1])) for token in tokens)
    return re.fullmatch(regex, text, re.DOTALL)


@settings(max_examples=300, deadline=None)
@given(
    patterns=st.lists(PATTERNS, max_size=30),
    texts=st.lists(st.text("ab/*😀\n🙂", max_size=8)),
    shift=st.integers(0, 130),
)
def test_finds_first_match_across_bitset_word_boundaries(patterns, texts, shift):
    patterns = ["z" * (shift + 1), *patterns]
    expected = [
        next((i for i, pattern in enumerate(patterns) if match_glob(pattern, text)), -1)
        for text in texts
    ]
    assert GlobAutomaton(patterns).first_match(texts).tolist() == expected


def test_pattern_can_span_multiple_bitset_words():
    text = "a?*\\" * 60
    assert GlobAutomaton([escape(text)]).first_match([text, text[:-1]]).tolist() == [
        0,
        -1,
    ]


def test_verdicts_for_edge_case_urls(spark):
    long_path = "/en/" + "x" * 20_000
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.org/a.net/es/": ("example.org", "/a.net/es/", None),
        "http://example.net:80/es/": ("example.net:80", "/es/", None),
        "x://NET/fr/\n://b/": ("net", "/fr/\n://b/", "net/fr/"),
        "http://ÄB.example.net/es/": ("Äb.example.net", "/es/", "net/es/"),
        "http://example.com" + long_path: ("example.com", long_path, "example.com/en/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts = {rule.name: rule.verdict for rule in SITE_RULES} | {None: "allow"}
    rows = [*enumerate(cases), (None, None), (None, None)]
    result_df = apply_url_rules(make_pages_df(spark, rows), SITE_RULES).drop("glob")
    assert collect_multiset(result_df) == Counter(
        (key, *cases[url], verdicts[cases[url][2]]) for key, url in rows
    )


def test_site_rules_take_precedence_over_globs(spark):
    rules = [SiteRule("allow", "example.com"), SiteRule("block", "example.com")]
    urls = [
        "x://casino.example.com/",
        "x://casino.example.org/",
        "x://example.org/casino.",
    ]
    result_df = apply_url_rules(make_pages_df(spark, list(enumerate(urls))), rules)
    assert collect_multiset(result_df.select("page_id", "verdict", "glob")) == Counter(
        [
            (0, "allow", "*.example.com/**"),
            (1, "block", "*casino*.**"),
            (2, "allow", None),
        ]
    )


def test_handles_empty_inputs_and_rejects_invalid_rule(spark):
    assert apply_url_rules(make_pages_df(spark, []), SITE_RULES).isEmpty()
    assert (
        apply_url_rules(make_pages_df(spark, [(1, "a://b")]), [], [], "block")
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError):
        SiteRule("block", "example.com/en")
