"""Tests for the per-page HTML parser. All malformed markup is synthetic."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.functions.markup import anchors, data_tables, table_rows


@pytest.mark.parametrize(
    "html, hrefs",
    [
        ("<A class=go HREF='a'>x</A><a href=b>y<a\nhref = \"c\" />", ["a", "b", "c"]),
        ('<a title="next >" data-href="no" href="a" href="b">', ["a"]),
        ("<a title=' href=no '><a href><a name=top><abbr href=no>", [""]),
        (
            "<a href='?a=1&amp;b=2&c=3&copy=4&copy;&#38;&#x26;&notit;'>",
            ["?a=1&b=2&c=3&copy=4©&&&notit;"],
        ),
        ("<!-- <a href=no> --><!--><a href=a><!-- <a href=no>", ["a"]),
        (
            "<SCRIPT>'</scripty><a href=no>'</script ><a href=a><style><a href=no>",
            ["a"],
        ),
        ("<title><a href=no></title><textarea><a href=no></textarea>", []),
        ("1 < 2 <a href=a>it's<a href='cut short", ["a"]),
    ],
)
def test_anchor_parsing_matches_browser_behavior(html, hrefs):
    assert [href for href, _ in anchors(html)] == hrefs


def test_anchor_text_is_stripped_of_tags_and_surrounding_whitespace():
    assert anchors("<a href=a>&nbsp;<b>Old</b> Town </a> after") == [("a", "Old Town")]


@pytest.mark.parametrize(
    "html, tables",
    [
        (
            "<table><tr><th>a<th>b<tr><td>1<th>2</table>",
            [(0, ["a", "b"], [["1", "2"]])],
        ),
        ("<table><tr><th>a<td>b</table>", [(0, [], [["a", "b"]])]),
        ("<table><tr><tr><th>a</table>", [(0, [], [[], ["a"]])]),
        ("<table><td>no row tag</tr><td>again", [(0, [], [["no row tag"], ["again"]])]),
        ("<table><thead><th>a<tbody><td>1", [(0, ["a"], [["1"]])]),
        ("<table><tr><td>frame<table><tr><td>in</table></table>", [(1, [], [["in"]])]),
        (
            "<table><tr><td>a</td></tr><table><tr><td>b",
            [(0, [], [["a"]]), (1, [], [["b"]])],
        ),
        (
            "<td>outside</td></table><table>stray<td>a</th>b</td>stray",
            [(0, [], [["ab"]])],
        ),
        (
            "<table><td> a<!-- x --> <script>y</script>&am<b>p; &eacute;&nbsp;",
            [(0, [], [["a &amp; é"]])],
        ),
        (
            f"<table><td>&#{'9' * 5000};&#{'0' * 5000}65;<td>cut<t",
            [(0, [], [["�A", "cut"]])],
        ),
    ],
)
def test_table_parsing_matches_browser_behavior(html, tables):
    assert data_tables(html) == tables


def test_table_rows_includes_nested_rows():
    html = "<table></table><table><tr><td><table><tr><td><a href=in>x</a></table>y<tr><td>a<th>-<td>b</table>"
    assert table_rows(html, 1, width=2) == [
        [("xy", "in"), ("x", "in")],
        None,
        [("a", None), ("b", None)],
    ]
    assert table_rows(html, 2, width=2) == [None]
    assert table_rows(html, 3, width=2) is None


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "<script>", "<table><td>", "&"]
)
def test_long_malformed_markup_parses_in_linear_time(piece):
    assert anchors(piece * 100_000) == []
    assert len(data_tables(piece * 100_000)) <= 1


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text().map(str.strip), min_size=1), min_size=1),
    st.booleans(),
    st.booleans(),
)
def test_cells_round_trip_through_html(rows, close_tags, upper_case):
    def render_tag(name):
        return (
            ""
            if name.startswith("/") and not close_tags
            else f"<{name.upper() if upper_case else name}>"
        )

    body = "".join(
        render_tag("tr")
        + "".join(render_tag("td") + escape(text) + render_tag("/td") for text in row)
        + render_tag("/tr")
        for row in rows
    )
    assert data_tables(render_tag("table") + body + render_tag("/table")) == [
        (0, [], rows)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<table> </table> <tr> </tr> <td> </td> <th> <tbody> <a> </a> <!-- --> ' < x".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    html = "".join(fragments)
    assert isinstance(anchors(html), list) and isinstance(data_tables(html), list)
    assert all(
        row is None or len(row) == 1 for row in table_rows(html, 0, width=1) or []
    )
