import random
import re
from itertools import combinations
from string import ascii_lowercase

import pytest

from appvitals.llm.queries import URL_RULES, url_verdicts
from appvitals.llm.url_filter import classify_urls, mine_block_rules
from tests.comparing import collect_sorted
from tests.llm.corpus import random_text, read_table_rows, add_conflicting_columns


def reference_verdict(url: str | None) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    matching_rules = [
        (h + p, verdict)
        for h, p, verdict in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def pages(spark, urls):
    return add_conflicting_columns(
        spark.createDataFrame(list(urls), "page_id bigint, url string")
    )


def make_rules_df(spark, rules=URL_RULES):
    return spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )


def mine_rules_from_labels(spark, labels):
    return mine_block_rules(spark.createDataFrame(labels, "url string, verdict string"))


def test_sample_uses_explicit_rules_and_falls_back_to_mined_rules(spark, sample_dir):
    urls = dict(read_table_rows(sample_dir, "pages", "page_id", "url"))
    rows = url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        host, path, rule, verdict = reference_verdict(urls[row.page_id])
        assert tuple(row)[1:5] == (
            host,
            path,
            rule,
            "block" if row.mined_rule and not rule else verdict,
        )


def test_mines_token_pair_when_neither_token_is_predictive_alone(spark):
    # Synthetic URLs: only those containing both "free" and "bets" are blocked.
    labels = [
        (
            f"http://{first}-{second}.test/{n}",
            "block" if (first, second) == ("free", "bets") else "allow",
        )
        for first in ("free", "fair")
        for second in ("bets", "books")
        for n in range(20)
    ]
    rules_df = mine_rules_from_labels(
        spark,
        [
            *labels,
            *[("http://once.test/x", "block")] * 99,
            (None, "block"),
            ("http://a.test", None),
        ],
    )
    assert collect_sorted(rules_df, "pattern", "confidence") == [
        (["host:bets", "host:free"], 1.0)
    ]
    urls = [
        "http://bets.free.example/",
        "http://free.example/bets",
        "http://bets.example/",
        "http://free-bets.org/",
    ]
    classified_df = classify_urls(
        pages(spark, enumerate(urls)), make_rules_df(spark), rules_df
    )
    assert collect_sorted(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
        (3, "allow"),
    ]


@pytest.mark.parametrize("words", ["abcd", "abcdef"])
def test_mined_rule_includes_all_required_tokens(spark, words):
    # Synthetic URLs: only those containing all the words are blocked.
    paths = [words, *combinations(words, len(words) - 1)] * 12
    labels = [
        (f"file:///{'/'.join(segments)}/{n}", "block" if segments == words else "allow")
        for n, segments in enumerate(paths)
    ]
    rules_df = mine_rules_from_labels(spark, labels)
    assert collect_sorted(rules_df, "pattern", "confidence") == [
        ([f"path:{word}" for word in words], 1.0)
    ]
    urls = [
        f"http://other.example/{'/'.join(segments)}" for segments in (words, words[1:])
    ]
    classified_df = classify_urls(
        pages(spark, enumerate(urls)), make_rules_df(spark), rules_df
    )
    assert collect_sorted(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = random_text(1, 40).replace(" ", "/")
    urls = [(f"http://a.test/{path}/{n}", "block") for n in range(12)]
    labels_df = spark.createDataFrame(urls, "url string, verdict string")
    assert mine_block_rules(labels_df, basket_tokens=6).count() == 42


@pytest.mark.parametrize("basket_tokens", [6, 30])
def test_long_url_rules_match_brute_force_regardless_of_basket_size(
    spark, basket_tokens
):
    # Synthetic URLs: the widely spaced tokens "a", "m" and "z" together are always blocked, and "q" nearly always is.
    rng, labels, examples = random.Random(0), [], []
    for _ in range(400):
        letters = [
            letter
            for letter in ascii_lowercase
            if rng.random() < (0.1 if letter == "q" else 0.5)
        ]
        blocked = {"a", "m", "z"} <= set(letters) or (
            "q" in letters and rng.random() < 0.95
        )
        labels.append((f"file:///{'/'.join(letters)}", "block" if blocked else "allow"))
        examples.append((set(letters), blocked))

    def find_frequent_patterns(pattern: tuple, matches: list, candidates: str):
        if sum(blocked for _, blocked in matches) >= 10:
            yield pattern, [blocked for _, blocked in matches]
            for i, letter in enumerate(candidates, 1):
                yield from find_frequent_patterns(
                    (*pattern, letter),
                    [example for example in matches if letter in example[0]],
                    candidates[i:],
                )

    rules = {
        pattern: outcomes
        for pattern, outcomes in find_frequent_patterns((), examples, ascii_lowercase)
        if sum(outcomes) / len(outcomes) >= 0.9
    }
    expected = [
        (
            [f"path:{letter}" for letter in pattern],
            sum(outcomes) / len(outcomes),
            sum(outcomes) / len(labels),
        )
        for pattern, outcomes in sorted(rules.items())
        if not any(
            subset in rules
            for size in range(len(pattern))
            for subset in combinations(pattern, size)
        )
    ]
    result_df = mine_block_rules(
        spark.createDataFrame(labels, "url string, verdict string"),
        basket_tokens=basket_tokens,
    )
    assert ("a", "m", "z") in rules
    assert (
        sorted(
            map(tuple, result_df.select("pattern", "confidence", "support").collect())
        )
        == expected
    )


def test_long_url_template_with_mixed_verdicts_collapses_to_one_token(spark):
    labels = [
        (
            f"http://{host}.test/{path}?{word}={n}",
            "block" if (host, word) == ("a", "x") else "allow",
        )
        for host, path in (("a", random_text(1, 2000).replace(" ", "/")), ("b", ""))
        for word in "xy"
        for n in range(12)
    ]
    assert collect_sorted(
        mine_rules_from_labels(spark, labels), "pattern", "support"
    ) == [(["host:a", "query:x"], 0.25)]


def test_handles_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "http://example.org",
            "http://example.org?x=/es/",
            "://ORG/",
            "a://b://org/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/É#/",
            "http://notexample.org/es/",
            "http://example.org/ES/",
            "http://É.com/de/",
        ),
        *(
            "http://example.org/en/19?x",
            "http://example.org:80/es/",
            f"http://{'a.' * 5000}com/de/\n{'b' * 50_000}",
        ),
    ]
    rows = [*enumerate(urls), (7, urls[7]), (7, urls[8]), (None, urls[7])]
    classified_df = classify_urls(
        pages(spark, rows), make_rules_df(spark), mine_rules_from_labels(spark, [])
    )
    actual = collect_sorted(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert sorted(actual, key=str) == sorted(
        ((page_id, *reference_verdict(url)) for page_id, url in rows), key=str
    )


def test_block_takes_precedence_on_ties_and_empty_inputs_are_handled(spark):
    rules = [("test", "/", "allow"), ("TEST", "/", "block"), (None, None, None)]
    empty_mined_df = mine_rules_from_labels(spark, [])
    pages_df = pages(spark, [(1, "http://a.test/")])
    assert collect_sorted(
        classify_urls(pages_df, make_rules_df(spark, rules), empty_mined_df),
        "rule",
        "verdict",
    ) == [("test/", "block")]
    assert collect_sorted(
        classify_urls(pages_df, make_rules_df(spark, []), empty_mined_df),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert (
        classify_urls(pages(spark, []), make_rules_df(spark), empty_mined_df).count()
        == 0
    )
