import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from rentlens.errors import InvalidInput
from rentlens.llm import queries
from rentlens.llm.ragged import Ragged
from rentlens.llm.url_filter import (
    classify_urls,
    build_site_rules,
    build_host_blocklist_rules,
)
from rentlens.llm.wildcards import NO_MATCH, WildcardAutomaton
from tests.llm.corpus import pages, read_column_by_key

# Maps each glob token to its equivalent regular expression.
GLOB_TO_REGEX = {
    "*a": "[^/]*a",
    "**b": ".*b",
    "?": "[^/]",
    "[a-b]": "[ab]",
    r"\?": r"\?",
}
GLOB_TO_REGEX |= {"a": "a", "/": "/", "é": "é"}
GLOBS = strategies.lists(strategies.sampled_from(list(GLOB_TO_REGEX)), max_size=6)

URLS = [
    *(
        None,
        "",
        "a.net/x",
        "://",
        "http://net/",
        "http://a.net",
        "http://a.net?x=/",
        "x://anet/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/1#/",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ),
    *("http://a.com/b.net/", "http://example.com/de"),
    "http://x.example.com/de/?u=http://a.org/fr/",
    *(
        "http://É.org/fr/\n",
        "http://a.net:80/",
        "http://" + "a." * 5000 + "org/fr/" + "x" * 5000,
    ),
]


def reference_filter_url(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + tail
    matching_rules = [
        (site + prefix, verdict)
        for verdict, site, prefix in queries.SITE_POLICY
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


@settings(deadline=None)
@given(
    strategies.lists(GLOBS, max_size=60),
    strategies.lists(strategies.text("ab/é?", max_size=7)),
)
def test_automaton_matches_equivalent_regexes(globs, texts):
    patterns = ["".join(map(GLOB_TO_REGEX.get, glob)) for glob in globs]
    expected = [
        next(
            (n for n, pattern in enumerate(patterns) if re.fullmatch(pattern, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    automaton = WildcardAutomaton.compile(["".join(glob) for glob in globs])
    assert (
        automaton.first_match(Ragged.of_bytes(pa.array(texts, pa.string()))).tolist()
        == expected
    )


def test_automaton_handles_many_patterns_and_pattern_longer_than_machine_word():
    globs = [f"*.site{n}.org/**" for n in range(2000)] + ["x" * 200 + "*"]
    texts = [f"a.b.site{n}.org/c/d" for n in range(2000)] + ["x" * 201, "x" * 199]
    matches = WildcardAutomaton.compile(globs).first_match(
        Ragged.of_bytes(pa.array(texts))
    )
    assert matches.tolist() == [*range(2001), NO_MATCH]


def test_longest_matching_site_rule_applies_to_edge_case_urls(spark):
    rows = [(n or None, url, None) for n, url in enumerate(URLS)] * 2
    classified = classify_urls(
        pages(spark, rows), build_site_rules(queries.SITE_POLICY)
    ).collect()
    assert Counter(map(tuple, classified)) == Counter(
        (n, *reference_filter_url(url)) for n, url, _ in rows
    )


def test_blocklist_matches_only_whole_words_in_host(spark):
    expected = {"m.best-casino.io/a": "gambling", "ads.x.io": "advertising"}
    expected |= {"roads.io/": None, "casinos.io/": None, "x.io/a-casino.html": None}
    rows = [(1, f"http://{url}", None) for url in expected]
    classified = classify_urls(
        pages(spark, rows), build_host_blocklist_rules()
    ).collect()
    assert {row.host + row.path: row.rule for row in classified} == expected


def test_block_rule_wins_ties_and_invalid_rules_are_rejected():
    assert (
        build_site_rules([("allow", "a", "/"), ("block", "a", "/")])[0].verdict
        == "block"
    )
    for invalid_rule in [("permit", "a", "/"), ("allow", "a", "b")]:
        with pytest.raises(InvalidInput):
            build_site_rules([invalid_rule])


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(pages(spark, []), build_host_blocklist_rules()).isEmpty()
    assert (
        classify_urls(pages(spark, [(1, "http://a/", "")]), [], "block").first().verdict
        == "block"
    )


def test_query_applies_site_policy_before_blocklist(spark, data_dir):
    urls = read_column_by_key(data_dir, "pages", "page_id", "url")
    classified = queries.url_verdicts(spark, data_dir).collect()
    assert len(classified) == len(urls)
    for row in classified:
        *parts, verdict = reference_filter_url(urls[row.page_id])
        assert row[1:5] == (*parts, "block" if row.trade else verdict)
        assert not (row.rule and row.trade)
