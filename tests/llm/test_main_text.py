"""Tests for main text extraction. All pages are synthetic unless they come from the sample tables."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from appvitals.llm import main_text
from appvitals.llm.article import BoilerplateConfig, extract_article_text
from appvitals.llm.html_blocks import parse_text_blocks
from appvitals.llm.main_text import extract_main_text
from appvitals.llm.queries import page_texts
from appvitals.llm.suffix_array import build_suffix_array
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    get_executed_plan,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.llm.sites import STYLES, make_site_page

ONE = random_text(1, 30)
TWO = random_text(2, 30)
NOISE = random_text("noise", 90)
FRAGMENTS = '< > </ <p> </p> <h1> <div> </div> <li> <a/href> <br> <article> <main> <td> =" <!-- x &'.split()


def pages(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id bigint, url string, html string")
    )


def extract_single_page_text(html: str) -> str:
    return extract_article_text(parse_text_blocks(html), {}, 1, BoilerplateConfig())


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 11))
def test_suffix_array_sorts_and_groups_by_prefix(tokens, depth):
    order, intervals = build_suffix_array(np.array(tokens, int), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in order]
    assert sorted(order) == list(range(len(tokens))) and prefixes == sorted(prefixes)
    assert intervals.tolist() == [
        sorted(set(prefixes)).index(prefix) + 1 for prefix in prefixes
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "a &amp;lt; b&#x1F600;&eacute; <b>bo</b>ld\n\t x<br>y 1 < 2",
            "a &lt; b😀é bold x y 1 < 2",
        ),
        (
            '<title>t</title><script>a="</p>x"</script><!-- <p>no --><p title="a>b">one<p>two<style>x',
            "one\n\ntwo",
        ),
        ("<nav>menu</nav><footer>end</footer><form><p>sign up</form><p hidden>no", ""),
        (
            "<article><header><h1>T</h1><p>byline</header><p>a<ul><li>b<li>c</ul></article>",
            "T\n\na\n\nb\n\nc",
        ),
        (
            f"<article><h1>T</h1><p>{ONE}<div class=ad-slot>buy</div><p>{TWO}</article>{NOISE}",
            f"T\n\n{ONE}\n\n{TWO}",
        ),
        (
            f"<article><p>{ONE}</article><div id=comments><article><p>{NOISE}</article></div>",
            ONE,
        ),
        (
            f"<form><div class=sidebar-layout><h1>T</h1><p>{ONE}<div class=sidebar>{NOISE}",
            f"T\n\n{ONE}",
        ),
        (
            f"<div class=x><h1>T</h1><p>{ONE}</div><div class=y><p>{NOISE}</div>",
            f"T\n\n{ONE}",
        ),
        (
            f"<div><a href=/>Home</a></div><div><section><p>{ONE}</section><section><p>{TWO}</div>",
            f"{ONE}\n\n{TWO}",
        ),
        (
            f"<h1>T</h1><div class='text no-ads'><a name=top>{ONE}<br>\n<br/>{TWO}</div>",
            f"T\n\n{ONE}\n\n{TWO}",
        ),
        (
            f"<div><h1>T</h1><p>{ONE}<div><p>{NOISE}</div></div>",
            f"T\n\n{ONE}\n\n{NOISE}",
        ),
        (
            f"<div><div><h1>T</h1></div><div><p>{ONE}</div></div><div class=y><p>{NOISE}",
            f"T\n\n{ONE}",
        ),
        (
            f"<article><p>{NOISE}<div><p>{ONE}</div><div><div><p>{TWO}</div></div>",
            f"{NOISE}\n\n{ONE}",
        ),
        (f"<p>a&#{'9' * 5000};b", "a\ufffdb"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
    ],
    ids=lambda text: text[:20],
)
def test_extracts_text_from_single_page(html, expected):
    assert extract_single_page_text(html) == expected


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parser_handles_malformed_markup(fragments):
    assert isinstance(extract_single_page_text("".join(fragments)), str)


def test_extracts_sample_articles_with_single_parse(spark, sample_dir):
    expected = []
    for page_id, url, html in sorted(
        read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    texts_df = page_texts(spark, sample_dir)
    assert collect_sorted(texts_df) == expected
    assert get_executed_plan(texts_df).count("MapInArrow") == 1


@pytest.mark.parametrize("shard_bytes", [1, 1 << 30])
def test_removes_repeated_boilerplate_without_markup_hints(spark, shard_bytes):
    def make_paragraphs(n: int) -> list[str]:
        quotation = [random_text("quotation", 60)] if n % 4 == 0 else []
        return [
            random_text(("copied", min(n, 135)), 40),
            *quotation,
            random_text(("second", min(n, 135)), 25),
        ]

    def make_html(n: int) -> str:
        first, *rest = make_paragraphs(n)
        box = f"<div>{random_text(('box', n < 20), 12)}</div>" if n < 39 else ""
        return (
            f"<div>{random_text('masthead', 150)}</div><p>Advertisement<p>{first} {random_text('inline', 9)}</p>{box}"
            f"<p>{'<p>'.join(rest)}<p>{random_text('legal', 12)} visitor {n} {random_text('imprint', 12)}"
        )

    def make_expected_text(n: int) -> str:
        first, *rest = make_paragraphs(n)
        rare_box = [random_text(("box", False), 12)] if 20 <= n < 39 else []
        return "\n\n".join([first, *rare_box, *rest])

    rows = [(n, f"http://site.test/{n}", make_html(n)) for n in range(200)]
    rows.append((200, "http://other.test/", f"<p>{random_text('legal', 12)}"))
    actual = collect_sorted(
        extract_main_text(pages(spark, rows), shard_bytes=shard_bytes),
        "page_id",
        "text",
    )
    assert actual == [
        *((n, make_expected_text(n)) for n in range(200)),
        (200, random_text("legal", 12)),
    ]


def test_incidental_repeats_within_a_shard_are_not_replicated_to_all_shards(
    spark, monkeypatch
):
    replicated_dfs = []
    original_to_all_shards = main_text._to_all_shards

    def spy_to_all_shards(phrases_df):
        replicated_dfs.append(phrases_df)
        return original_to_all_shards(phrases_df)

    monkeypatch.setattr(main_text, "_to_all_shards", spy_to_all_shards)
    articles = [
        f"{random_text(('own', n), 30)}\n\n{random_text(('quotation', n % 25), 12)}"
        for n in range(640)
    ]
    html = [
        "<p>" + text.replace("\n\n", "<p>") + f"<div>{random_text('footer', 8)}"
        for text in articles
    ]
    result_df = extract_main_text(
        pages(spark, [(n, "http://a.test/", page) for n, page in enumerate(html)]),
        shard_bytes=1,
    )
    assert collect_sorted(result_df, "page_id", "text") == list(enumerate(articles))
    assert replicated_dfs[0].count() == 1


def test_excludes_comments_teasers_and_ads_in_all_markup_styles(spark):
    pages_by_url = {
        f"http://{style}{site}.test/{page_number}": make_site_page(
            style, site, page_number
        )
        for style, site, page_number in product(STYLES, range(4), range(20))
    }
    result_df = extract_main_text(
        pages(spark, [(0, url, html) for url, (html, _) in pages_by_url.items()])
    )
    assert dict(collect_sorted(result_df, "url", "text")) == {
        url: text for url, (_, text) in pages_by_url.items()
    }


def test_removes_notice_repeated_in_every_article_element(spark):
    rows = [
        (
            n,
            "http://a.test/",
            f"<article><p>{random_text(n, 40)}<p>{ONE}<p>{TWO * (n < 4)}</article>",
        )
        for n in range(6)
    ]
    expected = [
        (n, f"{random_text(n, 40)}\n\n{TWO * (n < 4)}".strip()) for n in range(6)
    ]
    assert (
        collect_sorted(extract_main_text(pages(spark, rows)), "page_id", "text")
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [1, 1 << 30])
def test_removes_notice_repeated_across_a_site_section(spark, shard_bytes):
    pages_by_path = {}
    for n in range(50):
        de, fr, en = (random_text((language, n), 40) for language in ("de", "fr", "en"))
        quotation = TWO * (n < 15)
        pages_by_path[f"de/{n}"] = (
            f"<p>{de}<p>{random_text('hinweis', 20)}<p>{quotation}",
            f"{de}\n\n{quotation}".strip(),
        )
        pages_by_path[f"fr/{n}"] = (
            f"<article><p>{fr}<p>{random_text('avis', 20)}</article>",
            fr,
        )
        pages_by_path[f"{n}"] = f"<p>{en}<p>{random_text('notice', 20)}", en
        pages_by_path[f"copies/{n}"] = f"<h1>T</h1><div><p>{ONE}</div>", f"T\n\n{ONE}"
    pages_by_path["about"] = (
        f"<p>{NOISE}<p>{random_text('hinweis', 20)}",
        f"{NOISE}\n\n{random_text('hinweis', 20)}",
    )
    rows = [
        (0, f"http://a.test/{path}", f"{html}<div>{random_text('footer', 12)}")
        for path, (html, _) in pages_by_path.items()
    ]
    result_df = extract_main_text(pages(spark, rows), shard_bytes=shard_bytes)
    assert dict(collect_sorted(result_df, "url", "text")) == {
        f"http://a.test/{path}": text for path, (_, text) in pages_by_path.items()
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = random_text(3, 150_000)
    rows = [
        (1, None, None),
        (2, "x", ""),
        (3, None, long_text),
        *[(None, "http://a.test/", f"<p>{ONE}")] * 3,
    ]
    expected = [
        *[(None, "http://a.test/", ONE)] * 3,
        (1, None, ""),
        (2, "x", ""),
        (3, None, long_text),
        (4, "a://b", ""),
    ]
    assert (
        collect_sorted(extract_main_text(pages(spark, [*rows, (4, "a://b", None)])))
        == expected
    )
    assert extract_main_text(pages(spark, [])).count() == 0
