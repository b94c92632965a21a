"""Test column expressions against plain Python equivalents, and the HTML helper against the standard parser."""

import sys
import time
from datetime import date
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import dom, plain
from tiltyard.functions import dates, rates, text, urls
from tiltyard.functions.markup import ROOT, HtmlPage, resolve_link

# Synthetic HTML fragments, both well-formed and malformed, used to generate random pages.
FRAGMENTS = [
    *[
        "<div>",
        '<div class="a b">',
        "<DIV title='x > y' CLASS=a>",
        "<div class='ab'/>",
        "</div>",
        "</DIV >",
    ],
    *[
        "<span>",
        "</span>",
        "<a href=/x/>",
        '<a href="?a=1&amp;b" href="last">',
        "<a href>",
        "</a>",
        "<br>",
        "<img src=i />",
    ],
    *[
        "<!-- <div> -->",
        "<script>'<div>'</script>",
        "<style>p > a {}</style>",
        "<!DOCTYPE html>",
        "</p>",
    ],
    *[" one ", "&nbsp;two&amp;", "1 < 2", "\n", "é&#x1F600;"],
]


def apply(spark, expression, values) -> dict:
    return dict(
        spark.createDataFrame([(value,) for value in values], "value string")
        .select("value", expression(F.col("value")))
        .collect()
    )


def test_win_rate_rounds_like_python(spark):
    totals_df = spark.range(401).union(spark.range(800, 20_001, 3_200))
    pairs_df = totals_df.selectExpr("id AS total", "explode(sequence(0, id)) AS wins")
    actual = pairs_df.select(
        "wins", "total", rates.win_rate(F.col("wins"), F.col("total"))
    ).collect()
    assert all(
        rate == (round(wins / total * 100, 2) if total else 0)
        for wins, total, rate in actual
    )


def test_strip_removes_all_unicode_whitespace(spark):
    spaces = "".join(
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    )
    values = [f"{spaces}a {spaces}b{spaces}", spaces, "", "\u200ba\ufeff"]
    assert apply(spark, text.strip, values) == {
        value: value.strip() for value in values
    }


def test_title_case_matches_python_title(spark):
    values = [
        "5th coupe d'été",
        "2V2 SIDE event",
        "straße ßeta",
        "ǆungla",
        "ΟΔΟΣ οδος",
        "日本open",
        "e\u0301tude",
        "İSTANBUL ıi",
        "a  b",
        "",
    ]
    assert apply(spark, text.title_case, values) == {
        value: value.title() for value in values
    }


def test_file_key_replaces_each_unsafe_code_point(spark):
    expected = {
        "Unit 7/B": "Unit_7_B",
        "ゾルヴァ½": "ゾルヴァ½",
        "Zoe\u0308😀": "Zoe__",
        "../a": "___a",
        "": "",
    }
    assert apply(spark, text.file_key, expected) == expected


def test_event_date(spark):
    expected = {
        "Oct 24-26, 2025": date(2025, 10, 26),
        "Oct 24 - 26, 2025": date(2025, 10, 26),
        "oCT 05,2025": date(2025, 10, 5),
        "Oct 31-Nov 2, 2025": date(2025, 10, 2),
        "Feb 29, Hall 3, 2024": date(2024, 2, 29),
    }
    unparseable = [
        "June 5, 2025",
        "No dates",
        "Feb 29, 2025",
        "Oct 24–26, 2025",
        "Oct 24-, 2025",
        "Oct 5 2025",
        "Oct 5, 0",
        "Oct 5, 20255",
        "Oct 0, 2025",
        "",
        None,
    ]
    assert apply(
        spark, dates.event_date, [*expected, *unparseable]
    ) == expected | dict.fromkeys(unparseable)


def test_event_date_matches_reference_on_random_text(spark):
    rng = Random(1)
    token_choices = [
        ["", " ", "\u00a0"],
        ["Feb", "MAY", "sep", "Sept", "Feb-", "7"],
        [" ", " ", "\n", "", " 30-", " 7 - ", " 7–", " 30-Jun "],
        ["1", "09", "29", "31", "0", "100", "9th", ""],
        [", ", ",", " , Hall,\t", " "],
        ["2024", "2025 ", "02023", "1999\n", "2024.", ""],
    ]
    values = {"".join(map(rng.choice, token_choices)) for _ in range(5_000)}
    assert apply(spark, dates.event_date, values) == {
        value: plain.event_date(value) for value in values
    }


def test_results_url(spark):
    expected = {
        "https://host/coverage/cup/": "https://host/en/coverage/cup/results/",
        "https://host/en/coverage/cup": "https://host/en/en/coverage/cup/results/",
        "https://host": "https://host/en/results/",
        "": None,
    }
    assert apply(spark, urls.results_url, expected) == expected


def test_resolve_link_returns_none_for_invalid_url():
    assert resolve_link("https://host/a/b/", "../é/") == "https://host/a/é/"
    assert resolve_link("https://host/", "http://[broken") is None


@pytest.mark.parametrize(
    "href, expected",
    [
        ("a//b/?", "http://h/b/c/a//b/?"),
        ("g#", "http://h/b/c/g#"),
        ("", "http://h/b/c/d?q"),
        ("?y", "http://h/b/c/d?y"),
        ("#s", "http://h/b/c/d?q#s"),
        ("//g", "http://g"),
        ("..", "http://h/b/"),
        ("../../../g", "http://h/g"),
        ("/./g//../i", "http://h/g/i"),
        ("g?y/../x", "http://h/b/c/g?y/../x"),
        ("ftp://o/x/../y", "ftp://o/y"),
        ("mailto:a@b", "mailto:a@b"),
    ],
)
def test_resolve_link_follows_rfc_3986(href, expected):
    assert resolve_link("http://h/b/c/d?q", href) == expected


@pytest.mark.parametrize(
    "content, expected",
    [
        ("Pitch 1", "Pitch 1"),
        ("<b><i>Pitch 1</i></b>", "Pitch 1"),
        ("<img>Pitch 1", ""),
        ("<b>Pitch 1<br></b>", ""),
        ("<b></b>Pitch 1", ""),
        ("<!-- new -->Pitch 1", ""),
    ],
)
def test_sole_text_is_empty_for_heading_with_multiple_children(content, expected):
    page = HtmlPage("", f"<th>{content}</th>after")
    assert page.sole_text(page.find(ROOT, "th")) == expected


def test_unmatched_end_tags_do_not_slow_parsing():
    start_time = time.process_time()
    page = HtmlPage("", "<b>" * 40_000 + "</i>" * 40_000)
    assert (
        time.process_time() - start_time < 1 and len(page.find_all(ROOT, "b")) == 40_000
    )


@settings(max_examples=500, deadline=None, database=None)
@example("<div> one <!DOCTYPE html> one ")
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_html_page_matches_standard_parser(html):
    page, tree = HtmlPage("", html), dom.parse(html)
    for selector in (("div",), ("div", "a"), ("span",), ("a",)):
        actual = [
            (
                page.text(node),
                page.compact_text(node),
                page.attribute(node, "href"),
                page.text(page.enclosing(node, "div")),
            )
            for node in page.find_all(ROOT, *selector)
        ]
        assert actual == [
            (
                node.text,
                node.compact_text,
                node.attributes.get("href"),
                node.above("div") and node.above("div").text,
            )
            for node in tree.all(*selector)
        ]
        sole_texts = [page.sole_text(node) for node in page.find_all(ROOT, *selector)]
        assert sole_texts == [node.sole_text for node in tree.all(*selector)]


def test_truncated_markup_is_excluded_from_text():
    for truncated_markup in (
        '<a href="x > y',
        "<di",
        "<!-- <b>",
        "<script>let a = '<b>'",
    ):
        page = HtmlPage("", f"<p>kept{truncated_markup}")
        assert page.text(page.find(ROOT, "p")) == "kept"
