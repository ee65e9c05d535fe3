"""Tests for extracting links and table cells from HTML. The markup is synthetic and often deliberately malformed."""

import random
from html.parser import HTMLParser

from pyspark.sql.functions import col

from draftlens.functions.markup import (
    extract_attribute_values,
    decode_entities,
    extract_rows_with_attribute,
)


def evaluate_expression(frame, texts, column_fn):
    result_df = frame("id INT, text STRING", enumerate(texts)).select(
        "id", column_fn(col("text")).alias("value")
    )
    return {texts[row.id]: row.value for row in result_df.collect()}


def links(text):
    return extract_attribute_values(text, "a", "href")


def test_link_extraction_follows_html_parsing_rules(frame):
    cases = {
        """<a href="d"><A HREF='s'><a href=bare/>""": ["d", "s", "bare/"],
        '<a\n class=x href = "spaced" >': ["spaced"],
        '<a data-href="no" href="yes" href="later">': ["yes"],
        '<a title="a > b href=no" href="yes">': ["yes"],
        """<img alt='<a href="no">'><abbr href="no"><link href="no">""": [],
        '<!-- <a href="no"> --><a href="yes"><!-- <a href="no">': ["yes"],
        '<SCRIPT>"<!--<a href=no>"</SCRIPT ><a href="yes"><script><a href=no>': ["yes"],
        "<!-- <script> --><a href=yes><!-- </script> -->": ["yes"],
        """<a href="it's"><a href='say "hi"'><a href><a href=""><a name=top>""": [
            "it's",
            'say "hi"',
            "",
            "",
        ],
        '1 < 2 <a href="a&amp;b&#47;c"> <a href="cut': ["a&b/c"],
        "": [],
        None: None,
    }
    assert evaluate_expression(frame, list(cases), links) == cases


def test_link_extraction_matches_stdlib_parser_on_random_markup(frame):
    fragments = [
        '<a href="/x/1">',
        "<A Href=/x/2 id=k>",
        "<a class='c'\nhref='/x/3&amp;4'>",
        "</a>",
        "text & more ",
        '<p title="<a href=decoy>">',
        "<!-- <a href=hidden> -->",
        "<script>'<a href=code>'</script>",
        "<style>a[href] > b {}</style>",
        "<br/>",
        "<a name=n>",
        "<area href=other>",
        "<!DOCTYPE html>",
        "é😀",
    ]
    rng = random.Random(1)
    pages = list({"".join(rng.choices(fragments, k=30)) for _ in range(100)})

    def parse_links(page):
        tags = []
        parser = HTMLParser()
        parser.handle_starttag = lambda tag, attributes: tags.append(
            (tag, dict(attributes))
        )
        parser.feed(page)
        return [
            attributes["href"]
            for tag, attributes in tags
            if tag == "a" and "href" in attributes
        ]

    assert evaluate_expression(frame, pages, links) == {
        page: parse_links(page) for page in pages
    }


def test_extracts_link_at_end_of_large_page(frame):
    page = (
        "<p class=x>filler</p>" * 100_000
        + "<script>"
        + "x" * 1_000_000
        + '</script><a href="last">'
    )
    assert evaluate_expression(frame, [page], links)[page] == ["last"]


def test_entities_are_decoded_once(frame):
    cases = {
        "&#45;1&#x25; &#X1F600;": "-1% 😀",
        "&amp;lt; &nbsp;&minus;&percnt;&eacute;": "&lt; \xa0−%é",
        "a & b &unknown; &# &": "a & b &unknown; &# &",
        "?x=1&copy=2&amp y": "?x=1&copy=2& y",
        "&#0;&#xD800;&#99999999999999999999;&#xFFFFFFFFFFFFFFFFFF;": "�" * 4,
    }
    assert evaluate_expression(frame, list(cases), decode_entities) == cases


def test_row_extraction_returns_cell_text_from_same_row(frame):
    cases = {
        "<tr m=a><th>h</th><td>0</td><td><b>1</b><!-- <td>no</td> -->!</td></tr>": [
            ("a", "1!")
        ],
        "<tr m=a><td>0</td></tr><tr><td>0</td><td>no</td></tr><TR M=b><TD>0<TD>1": [
            ("a", ""),
            ("b", "1"),
        ],
        """<tr t='>' m="a"><td t="</td><td>">0</td><td>&lt;b&gt; 1 < 2</td></tr>""": [
            ("a", "<b> 1 < 2")
        ],
        "<tr m><td></td><td>\0$1</td></tr>": [("", "�$1")],
        "<track m=a><tr data-m=a><td>0</td><td>1</td></tr>": [],
    }
    actual = evaluate_expression(
        frame, list(cases), lambda text: extract_rows_with_attribute(text, "m", 1)
    )
    assert {
        page: [tuple(row) for row in page_rows] for page, page_rows in actual.items()
    } == cases
